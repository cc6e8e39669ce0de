-- Each lot's hourly arrivals per average weekday and weekend day over the span of all arrivals.
WITH a AS (SELECT s.LotID, e.EntryTime FROM parking_event e JOIN parking_spot s ON e.SpotID = s.SpotID
           WHERE e.EntryTime IS NOT NULL),
     span AS (SELECT min(CAST(EntryTime AS DATE)) AS d0, max(CAST(EntryTime AS DATE)) AS d1 FROM a),
     days AS (SELECT CASE WHEN isodow(d) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_kind, count(*) AS n
              FROM (SELECT unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS d FROM span) GROUP BY 1),
     c AS (SELECT LotID, CASE WHEN isodow(EntryTime) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_kind,
                  CAST(hour(EntryTime) AS INT) AS hour, count(*) AS arrivals FROM a GROUP BY 1, 2, 3)
SELECT LotID, c.day_kind, hour, arrivals, arrivals / n AS mean_per_day FROM c JOIN days USING (day_kind)

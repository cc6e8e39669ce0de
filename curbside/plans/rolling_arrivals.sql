-- Daily arrivals per lot for every day between its first and last arrival, with trailing 7-day totals.
WITH a AS (SELECT s.LotID, CAST(e.EntryTime AS DATE) AS day, count(*) AS arrivals
           FROM parking_event e JOIN parking_spot s ON e.SpotID = s.SpotID
           WHERE e.EntryTime IS NOT NULL GROUP BY 1, 2),
     span AS (SELECT LotID, min(day) AS d0, max(day) AS d1 FROM a GROUP BY 1),
     cal AS (SELECT LotID, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
     f AS (SELECT cal.LotID, cal.day, coalesce(a.arrivals, 0) AS arrivals FROM cal LEFT JOIN a USING (LotID, day))
SELECT LotID, day, arrivals,
       sum(arrivals) OVER (PARTITION BY LotID ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS arrivals_7d,
       sum(arrivals) OVER (PARTITION BY LotID ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM f

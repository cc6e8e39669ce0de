-- Arrivals and reservations per calendar date, ranked by arrivals.
WITH a AS (SELECT CAST(EntryTime AS DATE) AS day, count(*) AS n FROM parking_event WHERE EntryTime IS NOT NULL GROUP BY 1),
     r AS (SELECT CAST(StartTime AS DATE) AS day, count(*) AS n FROM reservation WHERE StartTime IS NOT NULL GROUP BY 1),
     d AS (SELECT coalesce(a.day, r.day) AS day, coalesce(a.n, 0) AS arrivals, coalesce(r.n, 0) AS reservations
           FROM a FULL OUTER JOIN r ON a.day = r.day)
SELECT day, CAST(isodow(day) AS INT) AS iso_weekday, arrivals, reservations,
       CAST(dense_rank() OVER (ORDER BY arrivals DESC) AS INT) AS day_rank
FROM d

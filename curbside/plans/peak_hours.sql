-- Arrivals per lot and hour of day, with the hour's dense rank within the lot.
WITH a AS (
  SELECT s.LotID, CAST(hour(e.EntryTime) AS INT) AS hour, count(*) AS arrivals
  FROM parking_event e JOIN parking_spot s ON e.SpotID = s.SpotID
  WHERE e.EntryTime IS NOT NULL
  GROUP BY 1, 2
)
SELECT LotID, hour, arrivals, CAST(dense_rank() OVER (PARTITION BY LotID ORDER BY arrivals DESC) AS INT) AS hour_rank
FROM a

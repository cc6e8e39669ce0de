-- Exact nearest-rank 50th, 90th and 99th percentile of closed-stay seconds per lot.
WITH c AS (
  SELECT s.LotID, CAST(epoch(e.ExitTime - e.EntryTime) AS BIGINT) AS d
  FROM parking_event e JOIN parking_spot s ON e.SpotID = s.SpotID
  WHERE e.EntryTime IS NOT NULL AND e.ExitTime IS NOT NULL AND e.ExitTime >= e.EntryTime
), r AS (
  SELECT LotID, d, row_number() OVER (PARTITION BY LotID ORDER BY d) AS k, count(*) OVER (PARTITION BY LotID) AS n FROM c
)
SELECT LotID, any_value(n) AS stays,
       max(d) FILTER (WHERE k = ceil(0.5 * n)) AS p50_seconds,
       max(d) FILTER (WHERE k = ceil(0.9 * n)) AS p90_seconds,
       max(d) FILTER (WHERE k = ceil(0.99 * n)) AS p99_seconds
FROM r GROUP BY 1

-- Per lot and day, the peak number of closed stays in progress and its first instant.
WITH s AS (
  SELECT p.LotID, e.EntryTime, e.ExitTime FROM parking_event e JOIN parking_spot p ON e.SpotID = p.SpotID
  WHERE e.EntryTime IS NOT NULL AND e.ExitTime IS NOT NULL AND e.ExitTime > e.EntryTime
), days AS (
  SELECT DISTINCT LotID, CAST(d AS DATE) AS day
  FROM s, unnest(generate_series(CAST(CAST(EntryTime AS DATE) AS TIMESTAMP),
                                 CAST(CAST(ExitTime - INTERVAL 1 MICROSECOND AS DATE) AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
), inst AS (
  SELECT LotID, CAST(day AS TIMESTAMP) AS t FROM days
  UNION SELECT d.LotID, s.EntryTime FROM s JOIN days d ON s.LotID = d.LotID AND CAST(s.EntryTime AS DATE) = d.day
), c AS (
  SELECT i.LotID, CAST(i.t AS DATE) AS day, i.t,
         (SELECT count(*) FROM s WHERE s.LotID = i.LotID AND s.EntryTime <= i.t AND s.ExitTime > i.t) AS n
  FROM inst i
)
SELECT LotID, day, max(n) AS peak, arg_min(t, (-n, t)) AS peak_at FROM c GROUP BY LotID, day HAVING max(n) > 0

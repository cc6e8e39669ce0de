-- Per spot and day, seconds covered by the union of closed stays, and stays started.
WITH s AS (
  SELECT EventID, SpotID, EntryTime, ExitTime FROM parking_event
  WHERE SpotID IS NOT NULL AND EntryTime IS NOT NULL AND ExitTime IS NOT NULL AND ExitTime >= EntryTime
), p AS (
  SELECT SpotID, CAST(d AS DATE) AS day,
         greatest(EntryTime, CAST(d AS TIMESTAMP)) AS ps, least(ExitTime, CAST(d AS TIMESTAMP) + INTERVAL 1 DAY) AS pe
  FROM s, unnest(generate_series(CAST(CAST(EntryTime AS DATE) AS TIMESTAMP),
                                 CAST(CAST(ExitTime - INTERVAL 1 MICROSECOND AS DATE) AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
  WHERE ExitTime > EntryTime
), o AS (
  SELECT *, max(pe) OVER (PARTITION BY SpotID, day ORDER BY ps, pe ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM p
), c AS (
  SELECT SpotID, day,
         sum(greatest(0, date_diff('second', CASE WHEN reach IS NULL THEN ps ELSE greatest(ps, reach) END, pe))) AS covered_seconds
  FROM o GROUP BY SpotID, day
), st AS (SELECT SpotID, CAST(EntryTime AS DATE) AS day, count(*) AS n FROM s GROUP BY 1, 2)
SELECT c.SpotID, c.day, CAST(c.covered_seconds AS BIGINT) AS covered_seconds, c.covered_seconds / 86400.0 AS utilization,
       coalesce(st.n, 0) AS stays_started
FROM c LEFT JOIN st USING (SpotID, day) WHERE c.covered_seconds > 0

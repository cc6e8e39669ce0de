-- Per lot and day, covered stay seconds over all the lot's spots divided by lot_spots * 86400.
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
         sum(greatest(0, date_diff('second', CASE WHEN reach IS NULL THEN ps ELSE greatest(ps, reach) END, pe))) AS covered
  FROM o GROUP BY SpotID, day HAVING sum(greatest(0, date_diff('second', CASE WHEN reach IS NULL THEN ps ELSE greatest(ps, reach) END, pe))) > 0
), st AS (SELECT SpotID, CAST(EntryTime AS DATE) AS day, count(*) AS n FROM s GROUP BY 1, 2),
sz AS (SELECT LotID, count(*) AS lot_spots FROM parking_spot GROUP BY LotID)
SELECT sp.LotID, c.day, CAST(sum(c.covered) AS BIGINT) AS covered_seconds, count(*) AS spots_used, sz.lot_spots,
       CAST(coalesce(sum(st.n), 0) AS BIGINT) AS stays_started, sum(c.covered) / (sz.lot_spots * 86400.0) AS utilization
FROM c JOIN parking_spot sp ON sp.SpotID = c.SpotID LEFT JOIN st ON st.SpotID = c.SpotID AND st.day = c.day
JOIN sz ON sz.LotID = sp.LotID
GROUP BY sp.LotID, c.day, sz.lot_spots

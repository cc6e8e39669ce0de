-- Per spot, gaps of six hours or more between a stay's entry and the furthest exit of earlier closed stays.
WITH s AS (
  SELECT SpotID, EventID, EntryTime, ExitTime FROM parking_event
  WHERE SpotID IS NOT NULL AND EntryTime IS NOT NULL AND ExitTime IS NOT NULL AND ExitTime >= EntryTime
), r AS (
  SELECT *, max(ExitTime) OVER (PARTITION BY SpotID ORDER BY EntryTime, EventID
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS idle_from
  FROM s
)
SELECT SpotID, idle_from, EntryTime AS idle_until, date_diff('second', idle_from, EntryTime) / 3600.0 AS idle_hours,
       EventID AS next_event
FROM r WHERE date_diff('second', idle_from, EntryTime) >= 6 * 3600

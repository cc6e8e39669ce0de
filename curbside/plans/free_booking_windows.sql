-- Free windows of at least 30 minutes between non-cancelled bookings, 08:00-20:00 on 2025-06-12.
WITH b AS (
  SELECT SpotID, greatest(StartTime, TIMESTAMP '2025-06-12 08:00:00') AS s, least(EndTime, TIMESTAMP '2025-06-12 20:00:00') AS e
  FROM reservation
  WHERE SpotID IS NOT NULL AND StartTime IS NOT NULL AND EndTime IS NOT NULL AND EndTime > StartTime
    AND (Status IS NULL OR Status <> 'Cancelled')
    AND StartTime < TIMESTAMP '2025-06-12 20:00:00' AND EndTime > TIMESTAMP '2025-06-12 08:00:00'
), w AS (
  SELECT SpotID, s, e, coalesce(max(e) OVER (PARTITION BY SpotID ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                                TIMESTAMP '2025-06-12 08:00:00') AS frontier FROM b
), g AS (
  SELECT SpotID, frontier AS free_from, s AS free_until FROM w WHERE s > frontier
  UNION ALL SELECT SpotID, max(e), TIMESTAMP '2025-06-12 20:00:00' FROM b GROUP BY SpotID
  UNION ALL SELECT SpotID, TIMESTAMP '2025-06-12 08:00:00', TIMESTAMP '2025-06-12 20:00:00' FROM parking_spot
    WHERE SpotID NOT IN (SELECT SpotID FROM b)
)
SELECT g.SpotID, free_from, free_until, date_diff('second', free_from, free_until) // 60 AS minutes
FROM g JOIN parking_spot p ON g.SpotID = p.SpotID
WHERE date_diff('second', free_from, free_until) >= 1800

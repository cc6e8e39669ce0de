-- Consecutive readings of a spot more than six hours apart.
WITH r AS (
  SELECT SpotID, RecordTimestamp AS gap_end,
         lag(RecordTimestamp) OVER (PARTITION BY SpotID ORDER BY RecordTimestamp) AS gap_start
  FROM availability_record
)
SELECT SpotID, gap_start, gap_end, date_diff('second', gap_start, gap_end) / 3600.0 AS gap_hours_observed
FROM r WHERE date_diff('second', gap_start, gap_end) > 6 * 3600

-- Runs of unchanged status per spot over readings with a status.
WITH r AS (
  SELECT SpotID, RecordTimestamp, AvailabilityStatus,
         lag(AvailabilityStatus) OVER (PARTITION BY SpotID ORDER BY RecordTimestamp) AS prev
  FROM availability_record WHERE AvailabilityStatus IS NOT NULL
), g AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev <> AvailabilityStatus THEN 1 ELSE 0 END)
              OVER (PARTITION BY SpotID ORDER BY RecordTimestamp) AS run_id FROM r
)
SELECT SpotID, any_value(AvailabilityStatus) AS status, min(RecordTimestamp) AS run_start,
       max(RecordTimestamp) AS run_end, count(*) AS readings
FROM g GROUP BY SpotID, run_id

-- One version per status change of each spot, with validity periods and a current flag.
WITH r AS (
  SELECT SpotID, RecordTimestamp, AvailabilityStatus,
         lag(AvailabilityStatus) OVER (PARTITION BY SpotID ORDER BY RecordTimestamp) AS prev
  FROM availability_record WHERE AvailabilityStatus IS NOT NULL
), v AS (
  SELECT SpotID, AvailabilityStatus AS Status, RecordTimestamp AS valid_from FROM r
  WHERE prev IS NULL OR prev <> AvailabilityStatus
)
SELECT SpotID, Status, valid_from, lead(valid_from) OVER (PARTITION BY SpotID ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY SpotID ORDER BY valid_from) IS NULL AS is_current
FROM v

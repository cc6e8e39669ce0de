-- Spot table with each Status set from the spot's latest reading that has a status.
WITH l AS (
  SELECT SpotID, arg_max(AvailabilityStatus, RecordTimestamp) AS st
  FROM availability_record WHERE AvailabilityStatus IS NOT NULL GROUP BY SpotID
)
SELECT s.SpotID, s.SpotType, coalesce(l.st, s.Status) AS Status, s.LotID,
       coalesce(l.st, s.Status) IS DISTINCT FROM s.Status AS changed
FROM parking_spot s LEFT JOIN l ON s.SpotID = l.SpotID

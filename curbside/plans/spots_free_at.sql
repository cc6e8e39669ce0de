-- Spots free at 2025-06-12 09:00:00: no covering stay or active booking, latest reading Vacant.
WITH last AS (
  SELECT SpotID, arg_max_null(AvailabilityStatus, RecordTimestamp) AS st, max(RecordTimestamp) AS ts
  FROM availability_record WHERE RecordTimestamp <= TIMESTAMP '2025-06-12 09:00:00' GROUP BY SpotID
)
SELECT s.SpotID, s.LotID, s.SpotType, l.ts AS last_reading
FROM parking_spot s JOIN last l ON s.SpotID = l.SpotID
WHERE l.st = 'Vacant'
  AND NOT EXISTS (SELECT 1 FROM parking_event e WHERE e.SpotID = s.SpotID AND e.EntryTime <= TIMESTAMP '2025-06-12 09:00:00'
                  AND (e.ExitTime IS NULL OR e.ExitTime > TIMESTAMP '2025-06-12 09:00:00'))
  AND NOT EXISTS (SELECT 1 FROM reservation r WHERE r.SpotID = s.SpotID AND r.Status = 'Active'
                  AND r.StartTime <= TIMESTAMP '2025-06-12 09:00:00' AND r.EndTime > TIMESTAMP '2025-06-12 09:00:00')

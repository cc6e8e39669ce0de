-- Closed stays with at least one Vacant reading of the spot strictly inside the stay.
SELECT e.EventID, e.SpotID,
       count(*) FILTER (WHERE a.AvailabilityStatus = 'Vacant') AS vacant_readings, count(*) AS inside_readings
FROM parking_event e JOIN availability_record a
  ON a.SpotID = e.SpotID AND a.RecordTimestamp > e.EntryTime AND a.RecordTimestamp < e.ExitTime
WHERE e.SpotID IS NOT NULL AND e.EntryTime IS NOT NULL AND e.ExitTime IS NOT NULL AND e.ExitTime >= e.EntryTime
GROUP BY e.EventID, e.SpotID
HAVING count(*) FILTER (WHERE a.AvailabilityStatus = 'Vacant') > 0

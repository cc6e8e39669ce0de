-- Each stay with its spot's latest reading at or before the arrival.
SELECT e.EventID, e.SpotID, e.EntryTime, a.RecordTimestamp AS reading_time, a.AvailabilityStatus AS reading_status
FROM (SELECT * FROM parking_event WHERE SpotID IS NOT NULL AND EntryTime IS NOT NULL) e
ASOF LEFT JOIN availability_record a ON e.SpotID = a.SpotID AND e.EntryTime >= a.RecordTimestamp

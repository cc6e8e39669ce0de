-- Bookings with no stay on the booked spot during the booked interval.
SELECT r.ReservationID, r.SpotID, r.StartTime, r.EndTime, r.Status
FROM reservation r
WHERE r.SpotID IS NOT NULL AND r.StartTime IS NOT NULL AND r.EndTime IS NOT NULL AND r.EndTime >= r.StartTime
  AND NOT EXISTS (
    SELECT 1 FROM parking_event e
    WHERE e.SpotID = r.SpotID AND e.EntryTime IS NOT NULL AND e.EntryTime <= r.EndTime
      AND (e.ExitTime IS NULL OR e.ExitTime >= r.StartTime))

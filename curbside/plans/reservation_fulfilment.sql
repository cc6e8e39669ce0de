-- Per lot and booking status: bookings, bookings followed by a stay, and the rate.
WITH c AS (
  SELECT r.*, s.LotID,
    EXISTS (SELECT 1 FROM parking_event e
            WHERE e.SpotID = r.SpotID AND e.EntryTime IS NOT NULL AND e.EntryTime <= r.EndTime
              AND (e.ExitTime IS NULL OR e.ExitTime >= r.StartTime)) AS ok
  FROM reservation r JOIN parking_spot s ON r.SpotID = s.SpotID
  WHERE r.StartTime IS NOT NULL AND r.EndTime IS NOT NULL AND r.EndTime >= r.StartTime
)
SELECT LotID, Status, count(*) AS reservations, count(*) FILTER (WHERE ok) AS fulfilled,
       count(*) FILTER (WHERE ok) / count(*) AS fulfilment_rate
FROM c GROUP BY LotID, Status

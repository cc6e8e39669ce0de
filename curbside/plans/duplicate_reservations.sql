-- Groups of reservations equal in every field but the key.
SELECT min(ReservationID) AS keep_id, count(*) AS copies, StartTime, EndTime, Status, DriverID, SpotID
FROM reservation GROUP BY StartTime, EndTime, Status, DriverID, SpotID HAVING count(*) >= 2

-- All reservations of spot 7, latest start first, NULL starts first, numbered 1..n.
SELECT row_number() OVER (ORDER BY StartTime DESC NULLS FIRST, ReservationID) AS position,
       ReservationID, StartTime, EndTime, Status, DriverID, SpotID
FROM reservation
WHERE SpotID = 7

-- Reservations whose booked interval lies within 2025-03-01 .. 2025-03-08, bounds inclusive.
SELECT ReservationID, StartTime, EndTime, Status, DriverID, SpotID
FROM reservation
WHERE StartTime >= TIMESTAMP '2025-03-01 00:00:00'
  AND EndTime <= TIMESTAMP '2025-03-08 00:00:00'

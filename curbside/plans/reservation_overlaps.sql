-- Pairs of bookings of one spot with overlapping intervals.
WITH v AS (SELECT * FROM reservation WHERE SpotID IS NOT NULL AND StartTime IS NOT NULL AND EndTime IS NOT NULL AND EndTime > StartTime)
SELECT a.ReservationID AS first_id, b.ReservationID AS second_id, a.SpotID,
       greatest(a.StartTime, b.StartTime) AS overlap_start, least(a.EndTime, b.EndTime) AS overlap_end
FROM v a JOIN v b ON a.SpotID = b.SpotID AND a.ReservationID < b.ReservationID
 AND a.StartTime < b.EndTime AND b.StartTime < a.EndTime

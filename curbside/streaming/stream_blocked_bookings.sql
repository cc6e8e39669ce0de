-- Active bookings whose spot's last on-time reading in the hour up to their start says 'Occupied'.
WITH f AS (
  SELECT row_ord, Occupancy_Status AS status,
    CASE WHEN regexp_full_match(trim(Parking_Spot_ID), '[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(trim(Parking_Spot_ID), '^([0-9]+)', 1) AS BIGINT) END AS SpotID,
    CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
         THEN date_trunc('second', TRY_CAST(Timestamp AS TIMESTAMP) + INTERVAL 500 MILLISECOND) END AS t
  FROM parking_feed),
m AS (SELECT *, max(t) OVER (ORDER BY row_ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM f),
r AS (SELECT * FROM m WHERE t IS NOT NULL AND SpotID IS NOT NULL AND status IS NOT NULL AND NOT coalesce(t < before - INTERVAL 1 HOUR, false)),
latest AS (
  SELECT b.ReservationID, b.SpotID, b.StartTime, r.t AS reading_time, r.row_ord, r.status
  FROM reservation b JOIN r ON r.SpotID = b.SpotID AND r.t BETWEEN b.StartTime - INTERVAL 1 HOUR AND b.StartTime
  WHERE b.Status = 'Active' AND b.EndTime > b.StartTime
  QUALIFY row_number() OVER (PARTITION BY b.ReservationID ORDER BY r.t DESC, r.row_ord DESC) = 1)
SELECT ReservationID, SpotID, StartTime, reading_time, row_ord FROM latest WHERE status = 'Occupied'

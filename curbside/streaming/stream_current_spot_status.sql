-- Each spot's latest status by time, then row_ord.
WITH f AS (SELECT row_ord, CASE WHEN regexp_full_match(trim(Parking_Spot_ID), '[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(trim(Parking_Spot_ID), '^([0-9]+)', 1) AS BIGINT) END AS SpotID, CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN date_trunc('second', TRY_CAST(Timestamp AS TIMESTAMP) + INTERVAL 500 MILLISECOND) END AS t, Occupancy_Status FROM parking_feed)
SELECT SpotID, arg_max(Occupancy_Status, (t, row_ord)) AS status, max(t) AS status_time, arg_max(row_ord, (t, row_ord)) AS row_ord
FROM f WHERE SpotID IS NOT NULL AND t IS NOT NULL AND Occupancy_Status IS NOT NULL GROUP BY SpotID

-- Per zone and 15-minute window: on-time readings (at most 1 h behind), occupied ones and distinct spot texts.
WITH f AS (SELECT *, CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN date_trunc('second', TRY_CAST(Timestamp AS TIMESTAMP) + INTERVAL 500 MILLISECOND) END AS t FROM parking_feed),
m AS (SELECT *, max(t) OVER (ORDER BY row_ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM f)
SELECT Parking_Lot_Section AS zone,
       time_bucket(INTERVAL 15 MINUTE, t) AS window_start, count(*) AS readings,
       count(*) FILTER (WHERE Occupancy_Status = 'Occupied') AS occupied, count(DISTINCT Parking_Spot_ID) AS distinct_spots
FROM m WHERE t IS NOT NULL AND NOT coalesce(t < mb - INTERVAL 1 HOUR, false) AND Parking_Lot_Section IS NOT NULL
GROUP BY 1, 2

-- On-time feed rows (at most 24 h behind) that repeat no earlier kept row.
WITH f AS (SELECT *, CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN date_trunc('second', TRY_CAST(Timestamp AS TIMESTAMP) + INTERVAL 500 MILLISECOND) END AS t FROM parking_feed),
m AS (SELECT *, max(t) OVER (ORDER BY row_ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM f),
k AS (SELECT * FROM m WHERE t IS NOT NULL AND NOT coalesce(t < mb - INTERVAL 24 HOUR, false))
SELECT min(row_ord) AS row_ord, any_value(t) AS reading_time FROM k
GROUP BY Timestamp, Parking_Spot_ID, Parking_Lot_Section, Spot_Size, Occupancy_Status, User_Type, Reserved_Status, Entry_Time, Exit_Time, Payment_Amount

-- Gaps over two hours between consecutive distinct on-time reading times of a spot.
WITH f AS (SELECT *, CASE WHEN regexp_full_match(trim(Parking_Spot_ID), '[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(trim(Parking_Spot_ID), '^([0-9]+)', 1) AS BIGINT) END AS SpotID, CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN date_trunc('second', TRY_CAST(Timestamp AS TIMESTAMP) + INTERVAL 500 MILLISECOND) END AS t FROM parking_feed),
m AS (SELECT *, max(t) OVER (ORDER BY row_ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM f),
d AS (SELECT DISTINCT SpotID, t FROM m WHERE t IS NOT NULL AND SpotID IS NOT NULL AND NOT coalesce(t < mb - INTERVAL 1 HOUR, false)),
g AS (SELECT SpotID, lag(t) OVER (PARTITION BY SpotID ORDER BY t) AS silent_from, t AS silent_until FROM d)
SELECT * FROM g WHERE date_diff('second', silent_from, silent_until) > 7200

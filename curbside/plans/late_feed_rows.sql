-- Feed rows whose reading time is more than ten minutes before an earlier-delivered reading.
WITH f AS (
  SELECT row_ord,
    CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
         THEN date_trunc('second', TRY_CAST(Timestamp AS TIMESTAMP) + INTERVAL 500 MILLISECOND) END AS reading_time
  FROM parking_feed
), m AS (
  SELECT *, max(reading_time) OVER (ORDER BY row_ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM f
)
SELECT row_ord, reading_time, max_before, date_diff('second', reading_time, max_before) AS lateness_seconds
FROM m WHERE reading_time IS NOT NULL AND date_diff('second', reading_time, max_before) > 600

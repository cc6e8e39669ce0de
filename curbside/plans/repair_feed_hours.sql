-- Full stay times for feed rows whose entry is a bare hour, dated by the reading.
WITH f AS (
  SELECT row_ord,
         TRY_CAST(CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                       THEN Timestamp END AS TIMESTAMP) AS ts,
         CASE WHEN regexp_full_match(trim(Entry_Time), '[0-9]{1,2}') AND CAST(trim(Entry_Time) AS INT) <= 23
              THEN CAST(trim(Entry_Time) AS INT) END AS eh,
         CASE WHEN regexp_full_match(trim(Exit_Time), '[0-9]{1,2}') AND CAST(trim(Exit_Time) AS INT) <= 23
              THEN CAST(trim(Exit_Time) AS INT) END AS xh
  FROM parking_feed
), g AS (
  SELECT row_ord, CAST(CAST(ts AS DATE) AS TIMESTAMP) + eh * INTERVAL 1 HOUR AS repaired_entry,
         CAST(CAST(ts AS DATE) AS TIMESTAMP) + xh * INTERVAL 1 HOUR AS same_day_exit
  FROM f WHERE eh IS NOT NULL AND ts IS NOT NULL
)
SELECT row_ord, repaired_entry,
       CASE WHEN same_day_exit < repaired_entry THEN same_day_exit + INTERVAL 1 DAY ELSE same_day_exit END AS repaired_exit
FROM g

-- Feed stays with a valid entry and known spot, numbered after the largest stored EventID.
WITH f AS (
  SELECT row_ord,
    CASE WHEN regexp_full_match(trim(Parking_Spot_ID), '[0-9]+(\.0)?')
         THEN TRY_CAST(regexp_extract(trim(Parking_Spot_ID), '^([0-9]+)', 1) AS BIGINT) END AS SpotID,
    CASE WHEN regexp_full_match(Entry_Time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
         THEN date_trunc('second', TRY_CAST(Entry_Time AS TIMESTAMP) + INTERVAL 500 MILLISECOND) END AS EntryTime,
    CASE WHEN regexp_full_match(Exit_Time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
         THEN date_trunc('second', TRY_CAST(Exit_Time AS TIMESTAMP) + INTERVAL 500 MILLISECOND) END AS ExitTime,
    CASE WHEN regexp_full_match(Payment_Amount, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(ROUND(COALESCE(TRY_CAST(Payment_Amount AS DECIMAL(38,20)),
                                      TRY_CAST(TRY_CAST(Payment_Amount AS DOUBLE) AS DECIMAL(38,20))), 2) AS DECIMAL(10,2)) END AS FeeCharged,
    User_Type
  FROM parking_feed
)
SELECT (SELECT coalesce(max(EventID), 0) FROM parking_event) + row_number() OVER (ORDER BY f.row_ord) AS EventID,
       EntryTime, ExitTime, FeeCharged, d.DriverID, f.SpotID, f.row_ord
FROM f LEFT JOIN driver d ON d.UserType = f.User_Type
WHERE EntryTime IS NOT NULL AND f.SpotID IN (SELECT SpotID FROM parking_spot)

-- Row counts of the seven staging tables split from the feed (missing-value tokens are NULL).
WITH f AS (
  SELECT row_ord,
    CASE WHEN Timestamp IN ('', 'NA', 'NaN', 'nan', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE Timestamp END AS Timestamp,
    CASE WHEN Parking_Spot_ID IN ('', 'NA', 'NaN', 'nan', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE Parking_Spot_ID END AS Parking_Spot_ID,
    CASE WHEN Parking_Lot_Section IN ('', 'NA', 'NaN', 'nan', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE Parking_Lot_Section END AS Parking_Lot_Section,
    CASE WHEN Spot_Size IN ('', 'NA', 'NaN', 'nan', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE Spot_Size END AS Spot_Size,
    CASE WHEN Occupancy_Status IN ('', 'NA', 'NaN', 'nan', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE Occupancy_Status END AS Occupancy_Status,
    CASE WHEN User_Type IN ('', 'NA', 'NaN', 'nan', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE User_Type END AS User_Type,
    CASE WHEN Reserved_Status IN ('', 'NA', 'NaN', 'nan', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE Reserved_Status END AS Reserved_Status,
    CASE WHEN Entry_Time IN ('', 'NA', 'NaN', 'nan', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE Entry_Time END AS Entry_Time,
    CASE WHEN Exit_Time IN ('', 'NA', 'NaN', 'nan', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE Exit_Time END AS Exit_Time,
    CASE WHEN Payment_Amount IN ('', 'NA', 'NaN', 'nan', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE Payment_Amount END AS Payment_Amount
  FROM parking_feed
)
SELECT 'lots' AS staged_table, count(*) AS row_count FROM (SELECT DISTINCT Parking_Lot_Section FROM f)
UNION ALL SELECT 'drivers', count(*) FROM (SELECT DISTINCT User_Type FROM f)
UNION ALL SELECT 'spots', count(*) FROM (SELECT DISTINCT Parking_Spot_ID, Spot_Size, Occupancy_Status, Parking_Lot_Section FROM f)
UNION ALL SELECT 'sensors', count(*) FROM (SELECT DISTINCT Parking_Spot_ID FROM f)
UNION ALL SELECT 'reservations', count(*) FROM f WHERE Reserved_Status IS NOT NULL
UNION ALL SELECT 'events', count(*) FROM f WHERE Entry_Time IS NOT NULL
UNION ALL SELECT 'availability', count(*) FROM f WHERE Timestamp IS NOT NULL

-- Feed rows with a value that fails its target type, and the first failing column.
WITH f AS (
  SELECT *,
    CASE
         WHEN ((CASE WHEN Timestamp IN ('', 'NA', 'NaN', 'nan', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE Timestamp END) IS NOT NULL AND NOT (regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AND TRY_CAST(Timestamp AS TIMESTAMP) IS NOT NULL)) THEN 'Timestamp'
         WHEN ((CASE WHEN Parking_Spot_ID IN ('', 'NA', 'NaN', 'nan', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE Parking_Spot_ID END) IS NOT NULL AND NOT (regexp_full_match(trim(Parking_Spot_ID), '[0-9]+(\.0)?') AND TRY_CAST(regexp_extract(trim(Parking_Spot_ID), '^([0-9]+)', 1) AS INTEGER) IS NOT NULL)) THEN 'Parking_Spot_ID'
         WHEN ((CASE WHEN Entry_Time IN ('', 'NA', 'NaN', 'nan', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE Entry_Time END) IS NOT NULL AND NOT (regexp_full_match(Entry_Time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AND TRY_CAST(Entry_Time AS TIMESTAMP) IS NOT NULL)) THEN 'Entry_Time'
         WHEN ((CASE WHEN Exit_Time IN ('', 'NA', 'NaN', 'nan', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE Exit_Time END) IS NOT NULL AND NOT (regexp_full_match(Exit_Time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AND TRY_CAST(Exit_Time AS TIMESTAMP) IS NOT NULL)) THEN 'Exit_Time'
         WHEN ((CASE WHEN Payment_Amount IN ('', 'NA', 'NaN', 'nan', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE Payment_Amount END) IS NOT NULL AND NOT (regexp_full_match(Payment_Amount, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(ROUND(COALESCE(TRY_CAST(Payment_Amount AS DECIMAL(38,20)), TRY_CAST(TRY_CAST(Payment_Amount AS DOUBLE) AS DECIMAL(38,20))), 2) AS DECIMAL(10,2)) IS NOT NULL)) THEN 'Payment_Amount'
         WHEN ((CASE WHEN Parking_Lot_Section IN ('', 'NA', 'NaN', 'nan', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE Parking_Lot_Section END) IS NOT NULL AND length(Parking_Lot_Section) > 50) THEN 'Parking_Lot_Section'
         WHEN ((CASE WHEN Spot_Size IN ('', 'NA', 'NaN', 'nan', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE Spot_Size END) IS NOT NULL AND length(Spot_Size) > 50) THEN 'Spot_Size'
         WHEN ((CASE WHEN User_Type IN ('', 'NA', 'NaN', 'nan', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE User_Type END) IS NOT NULL AND length(User_Type) > 50) THEN 'User_Type'
         WHEN ((CASE WHEN Occupancy_Status IN ('', 'NA', 'NaN', 'nan', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE Occupancy_Status END) IS NOT NULL AND length(Occupancy_Status) > 50) THEN 'Occupancy_Status'
    END AS reason_column
  FROM parking_feed
)
SELECT row_ord, reason_column,
  CASE reason_column WHEN 'Timestamp' THEN Timestamp WHEN 'Parking_Spot_ID' THEN Parking_Spot_ID WHEN 'Entry_Time' THEN Entry_Time WHEN 'Exit_Time' THEN Exit_Time WHEN 'Payment_Amount' THEN Payment_Amount WHEN 'Parking_Lot_Section' THEN Parking_Lot_Section WHEN 'Spot_Size' THEN Spot_Size WHEN 'User_Type' THEN User_Type WHEN 'Occupancy_Status' THEN Occupancy_Status END AS bad_value
FROM f WHERE reason_column IS NOT NULL

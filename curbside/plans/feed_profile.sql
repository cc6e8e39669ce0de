-- Per feed column: rows, NULLs, distinct non-null values and the longest text.
SELECT column_name, count(*) AS total_rows, count(*) - count(value) AS null_rows,
       count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INT) AS max_length
FROM (
  SELECT 'row_ord' AS column_name, CAST(row_ord AS VARCHAR) AS value FROM parking_feed
  UNION ALL SELECT 'Timestamp', Timestamp FROM parking_feed
  UNION ALL SELECT 'Parking_Spot_ID', Parking_Spot_ID FROM parking_feed
  UNION ALL SELECT 'Parking_Lot_Section', Parking_Lot_Section FROM parking_feed
  UNION ALL SELECT 'Spot_Size', Spot_Size FROM parking_feed
  UNION ALL SELECT 'Occupancy_Status', Occupancy_Status FROM parking_feed
  UNION ALL SELECT 'User_Type', User_Type FROM parking_feed
  UNION ALL SELECT 'Reserved_Status', Reserved_Status FROM parking_feed
  UNION ALL SELECT 'Entry_Time', Entry_Time FROM parking_feed
  UNION ALL SELECT 'Exit_Time', Exit_Time FROM parking_feed
  UNION ALL SELECT 'Payment_Amount', Payment_Amount FROM parking_feed
) GROUP BY column_name

-- Loaded and skipped rows per table of a full reload from the feed (missing-value tokens are NULL).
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
),
lots AS (SELECT Parking_Lot_Section AS zone FROM f GROUP BY 1),
lots_ok AS (SELECT zone FROM lots WHERE zone IS NULL OR length(zone) <= 50),
drv AS (SELECT User_Type AS ut FROM f GROUP BY 1),
drv_ok AS (SELECT ut FROM drv WHERE ut IS NULL OR length(ut) <= 50),
sp0 AS (
  SELECT Parking_Spot_ID AS t, Spot_Size, Occupancy_Status, Parking_Lot_Section AS zone, min(row_ord) AS fo
  FROM f GROUP BY ALL
),
sp1 AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY fo) AS k FROM sp0),
sp2 AS (
  SELECT *, CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(t), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS sid FROM sp1 WHERE k = 1
),
sp3 AS (
  SELECT *, NOT (t IS NOT NULL AND sid IS NULL)
            AND coalesce(length(Spot_Size), 0) <= 50 AND coalesce(length(Occupancy_Status), 0) <= 50
            AND EXISTS (SELECT 1 FROM lots_ok l WHERE l.zone IS NOT DISTINCT FROM sp2.zone)
            AND sid IS NOT NULL AS pre_ok
  FROM sp2
),
sp4 AS (
  SELECT *, pre_ok AND row_number() OVER (PARTITION BY pre_ok, sid ORDER BY fo) = 1 AS ok FROM sp3
),
spots_ok AS (SELECT sid FROM sp4 WHERE ok),
se0 AS (SELECT Parking_Spot_ID AS t, min(row_ord) AS fo FROM f GROUP BY 1),
se1 AS (SELECT *, CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(t), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS sid FROM se0),
se2 AS (
  SELECT *, NOT (t IS NOT NULL AND sid IS NULL) AND (sid IS NULL OR sid IN (SELECT sid FROM spots_ok)) AS pre_ok FROM se1
),
se3 AS (
  SELECT *, pre_ok AND (sid IS NULL OR row_number() OVER (PARTITION BY pre_ok, sid ORDER BY fo) = 1) AS ok FROM se2
),
r0 AS (
  SELECT *, CASE WHEN regexp_full_match(Entry_Time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN date_trunc('second', TRY_CAST(Entry_Time AS TIMESTAMP) + INTERVAL 500 MILLISECOND) END AS st, CASE WHEN regexp_full_match(Exit_Time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN date_trunc('second', TRY_CAST(Exit_Time AS TIMESTAMP) + INTERVAL 500 MILLISECOND) END AS et, CASE WHEN regexp_full_match(trim(Parking_Spot_ID), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(Parking_Spot_ID), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS sid
  FROM f WHERE Reserved_Status IS NOT NULL
),
r1 AS (
  SELECT NOT (Entry_Time IS NOT NULL AND st IS NULL) AND NOT (Exit_Time IS NOT NULL AND et IS NULL)
         AND NOT (Parking_Spot_ID IS NOT NULL AND sid IS NULL) AND coalesce(length(Reserved_Status), 0) <= 50
         AND EXISTS (SELECT 1 FROM drv_ok d WHERE d.ut IS NOT DISTINCT FROM r0.User_Type)
         AND (sid IS NULL OR sid IN (SELECT sid FROM spots_ok)) AS ok
  FROM r0
),
e0 AS (
  SELECT *, CASE WHEN regexp_full_match(Entry_Time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN date_trunc('second', TRY_CAST(Entry_Time AS TIMESTAMP) + INTERVAL 500 MILLISECOND) END AS st, CASE WHEN regexp_full_match(Exit_Time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN date_trunc('second', TRY_CAST(Exit_Time AS TIMESTAMP) + INTERVAL 500 MILLISECOND) END AS et, CASE WHEN regexp_full_match(trim(Parking_Spot_ID), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(Parking_Spot_ID), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS sid, CASE WHEN regexp_full_match(Payment_Amount, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(ROUND(COALESCE(TRY_CAST(Payment_Amount AS DECIMAL(38,20)), TRY_CAST(TRY_CAST(Payment_Amount AS DOUBLE) AS DECIMAL(38,20))), 2) AS DECIMAL(10,2)) END AS fee
  FROM f WHERE Entry_Time IS NOT NULL
),
e1 AS (
  SELECT NOT (st IS NULL) AND NOT (Exit_Time IS NOT NULL AND et IS NULL)
         AND NOT (Payment_Amount IS NOT NULL AND fee IS NULL)
         AND NOT (Parking_Spot_ID IS NOT NULL AND sid IS NULL)
         AND EXISTS (SELECT 1 FROM drv_ok d WHERE d.ut IS NOT DISTINCT FROM e0.User_Type)
         AND (sid IS NULL OR sid IN (SELECT sid FROM spots_ok)) AS ok
  FROM e0
),
a0 AS (
  SELECT *, row_number() OVER (PARTITION BY Parking_Spot_ID, Timestamp ORDER BY row_ord) AS k
  FROM f WHERE Timestamp IS NOT NULL
),
a1 AS (SELECT *, CASE WHEN regexp_full_match(trim(Parking_Spot_ID), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(Parking_Spot_ID), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS sid, CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN date_trunc('second', TRY_CAST(Timestamp AS TIMESTAMP) + INTERVAL 500 MILLISECOND) END AS ts FROM a0 WHERE k = 1),
a2 AS (
  SELECT *, NOT (Parking_Spot_ID IS NOT NULL AND sid IS NULL) AND ts IS NOT NULL
            AND coalesce(length(Occupancy_Status), 0) <= 50
            AND (sid IS NULL OR sid IN (SELECT sid FROM spots_ok)) AND sid IS NOT NULL AS pre_ok
  FROM a1
),
a3 AS (
  SELECT *, pre_ok AND row_number() OVER (PARTITION BY pre_ok, sid, ts ORDER BY row_ord) = 1 AS ok FROM a2
)
SELECT 'ParkingLot' AS table_name, (SELECT count(*) FROM lots_ok) AS loaded,
       (SELECT count(*) FROM lots) - (SELECT count(*) FROM lots_ok) AS skipped
UNION ALL SELECT 'Driver', (SELECT count(*) FROM drv_ok), (SELECT count(*) FROM drv) - (SELECT count(*) FROM drv_ok)
UNION ALL SELECT 'ParkingSpot', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM sp4
UNION ALL SELECT 'Sensor', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM se3
UNION ALL SELECT 'Reservation', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM r1
UNION ALL SELECT 'ParkingEvent', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM e1
UNION ALL SELECT 'AvailabilityRecord', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM a3

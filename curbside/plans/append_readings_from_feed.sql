-- Feed readings with a valid time and known spot, first per (spot, time), not yet stored.
WITH f AS (
  SELECT row_ord,
    CASE WHEN regexp_full_match(trim(Parking_Spot_ID), '[0-9]+(\.0)?')
         THEN TRY_CAST(regexp_extract(trim(Parking_Spot_ID), '^([0-9]+)', 1) AS BIGINT) END AS SpotID,
    CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
         THEN date_trunc('second', TRY_CAST(Timestamp AS TIMESTAMP) + INTERVAL 500 MILLISECOND) END AS RecordTimestamp,
    Occupancy_Status AS AvailabilityStatus
  FROM parking_feed
), c AS (
  SELECT *, row_number() OVER (PARTITION BY SpotID, RecordTimestamp ORDER BY row_ord) AS rn
  FROM f WHERE RecordTimestamp IS NOT NULL AND SpotID IN (SELECT SpotID FROM parking_spot)
)
SELECT SpotID, RecordTimestamp, AvailabilityStatus FROM c
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM availability_record a WHERE a.SpotID = c.SpotID AND a.RecordTimestamp = c.RecordTimestamp)

-- Feed spots new to the stored spot table or stored with another lot or size.
WITH f AS (
  SELECT *, TRY_CAST(regexp_extract(trim(Parking_Spot_ID), '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS SpotID
  FROM parking_feed WHERE regexp_full_match(trim(Parking_Spot_ID), '[0-9]+(\.0)?')
), d AS (
  SELECT SpotID, arg_min_null(Parking_Lot_Section, row_ord) AS feed_zone, arg_min_null(Spot_Size, row_ord) AS feed_type
  FROM f WHERE SpotID IS NOT NULL GROUP BY SpotID
), c AS (
  SELECT d.SpotID, l.LotID AS feed_lot, s.LotID AS stored_lot, d.feed_type, s.SpotType AS stored_type, s.SpotID AS sid
  FROM d LEFT JOIN parking_lot l ON l.Zone = d.feed_zone LEFT JOIN parking_spot s ON s.SpotID = d.SpotID
)
SELECT SpotID, CASE WHEN sid IS NULL THEN 'new' ELSE 'changed' END AS change, feed_lot, stored_lot, feed_type, stored_type
FROM c WHERE sid IS NULL OR feed_lot IS DISTINCT FROM stored_lot OR feed_type IS DISTINCT FROM stored_type

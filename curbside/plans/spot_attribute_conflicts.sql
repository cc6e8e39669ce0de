-- Feed spots sent with more than one zone or size, with the first row's zone and size.
WITH f AS (
  SELECT *, TRY_CAST(regexp_extract(trim(Parking_Spot_ID), '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS SpotID
  FROM parking_feed WHERE regexp_full_match(trim(Parking_Spot_ID), '[0-9]+(\.0)?')
)
SELECT SpotID,
  count(DISTINCT Parking_Lot_Section) + max(CASE WHEN Parking_Lot_Section IS NULL THEN 1 ELSE 0 END) AS zones,
  count(DISTINCT Spot_Size) + max(CASE WHEN Spot_Size IS NULL THEN 1 ELSE 0 END) AS sizes,
  arg_min_null(Parking_Lot_Section, row_ord) AS first_zone, arg_min_null(Spot_Size, row_ord) AS first_size, count(*) AS feed_rows
FROM f WHERE SpotID IS NOT NULL GROUP BY SpotID
HAVING count(DISTINCT Parking_Lot_Section) + max(CASE WHEN Parking_Lot_Section IS NULL THEN 1 ELSE 0 END) > 1
    OR count(DISTINCT Spot_Size) + max(CASE WHEN Spot_Size IS NULL THEN 1 ELSE 0 END) > 1

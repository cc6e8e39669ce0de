-- Raw lot names sharing a case- and white-space-insensitive form with another raw name.
WITH v AS (
  SELECT Parking_Lot_Section AS variant, count(*) AS feed_rows,
         lower(trim(regexp_replace(Parking_Lot_Section, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+', ' ', 'g'))) AS canonical
  FROM parking_feed WHERE Parking_Lot_Section IS NOT NULL GROUP BY 1
)
SELECT canonical, variant, feed_rows FROM v
WHERE canonical IN (SELECT canonical FROM v GROUP BY canonical HAVING count(*) >= 2)

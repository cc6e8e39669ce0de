-- Per lot, spots with and without a sensor, plus one row of spare sensors.
WITH s AS (
  SELECT p.LotID, p.SpotID IN (SELECT SpotID FROM sensor WHERE SpotID IS NOT NULL) AS has FROM parking_spot p
)
SELECT l.LotID, l.Zone, count(s.LotID) AS spots, count(*) FILTER (WHERE s.has) AS with_sensor,
       count(s.LotID) - count(*) FILTER (WHERE s.has) AS without_sensor
FROM parking_lot l LEFT JOIN s ON l.LotID = s.LotID GROUP BY l.LotID, l.Zone
UNION ALL SELECT NULL, NULL, 0, 0, count(*) FILTER (WHERE SpotID IS NULL) FROM sensor

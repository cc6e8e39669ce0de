-- Per lot, spot states from each spot's latest reading at or before 2025-07-01 12:00:00.
WITH last AS (
  SELECT SpotID, arg_max_null(AvailabilityStatus, RecordTimestamp) AS st, max(RecordTimestamp) AS ts
  FROM availability_record WHERE RecordTimestamp <= TIMESTAMP '2025-07-01 12:00:00' GROUP BY SpotID
), sp AS (
  SELECT s.LotID, l.st, l.ts FROM parking_spot s LEFT JOIN last l USING (SpotID)
)
SELECT p.LotID, p.Zone,
  count(sp.LotID) AS total_spots,
  count(*) FILTER (WHERE sp.ts IS NOT NULL AND sp.st = 'Occupied') AS occupied,
  count(*) FILTER (WHERE sp.ts IS NOT NULL AND sp.st = 'Vacant') AS vacant,
  count(*) FILTER (WHERE sp.ts IS NOT NULL AND (sp.st IS NULL OR sp.st NOT IN ('Occupied', 'Vacant'))) AS unknown,
  count(*) FILTER (WHERE sp.LotID IS NOT NULL AND sp.ts IS NULL) AS never_read
FROM parking_lot p LEFT JOIN sp ON p.LotID = sp.LotID
GROUP BY p.LotID, p.Zone

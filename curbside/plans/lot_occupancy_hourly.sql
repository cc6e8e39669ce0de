-- Spots occupied, vacant and unknown per lot at every clock hour, latest reading carried forward.
WITH h AS (
  SELECT unnest(generate_series(date_trunc('hour', min(RecordTimestamp)), date_trunc('hour', max(RecordTimestamp)),
                                INTERVAL 1 HOUR)) AS hour_start
  FROM availability_record
), st AS (
  SELECT s.SpotID, s.LotID, h.hour_start, a.AvailabilityStatus AS state, a.RecordTimestamp
  FROM parking_spot s CROSS JOIN h
  ASOF LEFT JOIN availability_record a ON a.SpotID = s.SpotID AND h.hour_start >= a.RecordTimestamp
)
SELECT LotID, hour_start,
  count(*) FILTER (WHERE RecordTimestamp IS NOT NULL AND state = 'Occupied') AS occupied,
  count(*) FILTER (WHERE RecordTimestamp IS NOT NULL AND state = 'Vacant') AS vacant,
  count(*) FILTER (WHERE RecordTimestamp IS NULL OR state IS NULL OR state NOT IN ('Occupied', 'Vacant')) AS unknown,
  count(*) AS lot_spots
FROM st GROUP BY LotID, hour_start

-- Each sensor's readings and last reading up to the end of 2025, stale after 24 silent hours.
WITH a AS (
  SELECT SpotID, count(*) AS n, max(RecordTimestamp) AS last_reading
  FROM availability_record WHERE RecordTimestamp <= TIMESTAMP '2025-12-31 23:59:59' GROUP BY SpotID
)
SELECT s.SensorID, s.SpotID, coalesce(a.n, 0) AS readings, a.last_reading,
       a.last_reading IS NULL OR date_diff('second', a.last_reading, TIMESTAMP '2025-12-31 23:59:59') > 24 * 3600 AS stale
FROM sensor s LEFT JOIN a ON s.SpotID = a.SpotID

-- Per spot, transition probabilities between consecutive Vacant/Occupied readings.
WITH r AS (
  SELECT SpotID, AvailabilityStatus AS st,
         lag(AvailabilityStatus) OVER (PARTITION BY SpotID ORDER BY RecordTimestamp) AS prev
  FROM availability_record WHERE AvailabilityStatus IN ('Vacant', 'Occupied')
), c AS (
  SELECT SpotID, count(*) AS pairs,
    count(*) FILTER (WHERE prev = 'Vacant' AND st = 'Vacant') AS vv,
    count(*) FILTER (WHERE prev = 'Vacant' AND st = 'Occupied') AS vo,
    count(*) FILTER (WHERE prev = 'Occupied' AND st = 'Vacant') AS ov,
    count(*) FILTER (WHERE prev = 'Occupied' AND st = 'Occupied') AS oo
  FROM r WHERE prev IS NOT NULL GROUP BY SpotID
), p AS (
  SELECT SpotID, pairs,
    CASE WHEN vv + vo > 0 THEN vo / (vv + vo) END AS a,
    CASE WHEN ov + oo > 0 THEN ov / (ov + oo) END AS b
  FROM c
)
SELECT SpotID, pairs, a AS p_vacant_to_occupied, b AS p_occupied_to_vacant,
       CASE WHEN a + b > 0 THEN b / (a + b) END AS stationary_vacant
FROM p

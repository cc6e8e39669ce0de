-- (spot, day) pairs with at least ten status changes among Vacant/Occupied readings.
WITH r AS (
  SELECT SpotID, CAST(RecordTimestamp AS DATE) AS day, AvailabilityStatus AS st,
         lag(AvailabilityStatus) OVER (PARTITION BY SpotID, CAST(RecordTimestamp AS DATE) ORDER BY RecordTimestamp) AS prev
  FROM availability_record WHERE AvailabilityStatus IN ('Vacant', 'Occupied')
)
SELECT SpotID, day, count(*) AS readings, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> st) AS changes
FROM r GROUP BY SpotID, day
HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev <> st) >= 10

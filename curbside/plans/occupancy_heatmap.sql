-- Occupied share of Vacant/Occupied readings per lot, ISO weekday and hour.
SELECT s.LotID, CAST(isodow(a.RecordTimestamp) AS INT) AS iso_weekday, CAST(hour(a.RecordTimestamp) AS INT) AS hour,
       count(*) AS readings, count(*) FILTER (WHERE a.AvailabilityStatus = 'Occupied') AS occupied,
       count(*) FILTER (WHERE a.AvailabilityStatus = 'Occupied') / count(*) AS occupied_share
FROM availability_record a JOIN parking_spot s ON a.SpotID = s.SpotID
WHERE a.AvailabilityStatus IN ('Vacant', 'Occupied')
GROUP BY 1, 2, 3

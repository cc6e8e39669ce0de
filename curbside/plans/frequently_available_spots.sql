-- Spots whose vacant share of Vacant/Occupied readings is at least one half.
SELECT SpotID, count(*) AS readings, count(*) FILTER (WHERE AvailabilityStatus = 'Vacant') AS vacant_readings,
       count(*) FILTER (WHERE AvailabilityStatus = 'Vacant') / count(*) AS vacant_rate
FROM availability_record WHERE AvailabilityStatus IN ('Vacant', 'Occupied')
GROUP BY SpotID HAVING count(*) FILTER (WHERE AvailabilityStatus = 'Vacant') / count(*) >= 0.5

-- One row per spot: bookings, stays, revenue, readings, vacant share and latest status.
WITH r AS (SELECT SpotID, count(*) AS n FROM reservation GROUP BY SpotID),
e AS (SELECT SpotID, count(*) AS n, sum(FeeCharged) AS fee FROM parking_event GROUP BY SpotID),
a AS (SELECT SpotID, count(*) AS n, count(*) FILTER (WHERE AvailabilityStatus = 'Vacant') AS v,
             count(*) FILTER (WHERE AvailabilityStatus IN ('Vacant', 'Occupied')) AS c,
             arg_max_null(AvailabilityStatus, RecordTimestamp) AS last_status FROM availability_record GROUP BY SpotID)
SELECT p.SpotID, p.LotID, coalesce(r.n, 0) AS reservations, coalesce(e.n, 0) AS stays,
       CAST(coalesce(e.fee, 0) AS DECIMAL(20,2)) AS revenue, coalesce(a.n, 0) AS readings,
       CASE WHEN a.c > 0 THEN a.v / a.c END AS vacant_share, a.last_status
FROM parking_spot p LEFT JOIN r ON r.SpotID = p.SpotID LEFT JOIN e ON e.SpotID = p.SpotID LEFT JOIN a ON a.SpotID = p.SpotID

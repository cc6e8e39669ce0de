-- Per lot and date: arrivals, revenue, reservations, counted readings and their occupied share.
WITH u AS (
  SELECT SpotID, CAST(EntryTime AS DATE) AS day, 1 AS a, FeeCharged AS fee, 0 AS r, 0 AS n, 0 AS o
  FROM parking_event WHERE EntryTime IS NOT NULL
  UNION ALL
  SELECT SpotID, CAST(StartTime AS DATE), 0, NULL, 1, 0, 0 FROM reservation WHERE StartTime IS NOT NULL
  UNION ALL
  SELECT SpotID, CAST(RecordTimestamp AS DATE), 0, NULL, 0,
         CASE WHEN AvailabilityStatus IN ('Vacant', 'Occupied') THEN 1 ELSE 0 END,
         CASE WHEN AvailabilityStatus = 'Occupied' THEN 1 ELSE 0 END
  FROM availability_record
)
SELECT s.LotID, u.day, sum(a) AS arrivals, coalesce(sum(fee), 0) AS revenue, sum(r) AS reservations,
       sum(n) AS readings, CASE WHEN sum(n) > 0 THEN sum(o) / sum(n) END AS occupied_share
FROM u JOIN parking_spot s ON u.SpotID = s.SpotID
GROUP BY 1, 2

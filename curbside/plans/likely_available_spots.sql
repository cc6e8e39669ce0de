-- Top 10 spots by vacant share of readings at 08:00-08:59, with bookings and arrivals in that hour.
WITH s AS (
  SELECT SpotID, count(*) AS readings,
         count(*) FILTER (WHERE AvailabilityStatus = 'Vacant') / count(*) AS vacant_share
  FROM availability_record
  WHERE AvailabilityStatus IN ('Vacant', 'Occupied') AND hour(RecordTimestamp) = 8
  GROUP BY SpotID HAVING count(*) >= 1
), r AS (
  SELECT *, row_number() OVER (ORDER BY vacant_share DESC, readings DESC, SpotID) AS rank FROM s
)
SELECT CAST(rank AS INT) AS rank, SpotID, readings, vacant_share,
       (SELECT count(*) FROM reservation x WHERE x.SpotID = r.SpotID AND hour(x.StartTime) = 8) AS reservations_in_slot,
       (SELECT count(*) FROM parking_event e WHERE e.SpotID = r.SpotID AND hour(e.EntryTime) = 8) AS arrivals_in_slot
FROM r WHERE rank <= 10

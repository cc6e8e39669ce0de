-- 15-minute windows where at least 90% of a lot's on-time Vacant/Occupied readings (two or more) say Occupied.
WITH f AS (SELECT *, CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN date_trunc('second', TRY_CAST(Timestamp AS TIMESTAMP) + INTERVAL 500 MILLISECOND) END AS t FROM parking_feed),
m AS (SELECT *, max(t) OVER (ORDER BY row_ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM f),
c AS (SELECT l.LotID, time_bucket(INTERVAL 15 MINUTE, t) AS window_start, count(*) AS readings,
             count(*) FILTER (WHERE Occupancy_Status = 'Occupied') AS occupied
      FROM m JOIN parking_lot l ON l.Zone = m.Parking_Lot_Section
      WHERE t IS NOT NULL AND NOT coalesce(t < mb - INTERVAL 1 HOUR, false) AND Occupancy_Status IN ('Occupied', 'Vacant')
      GROUP BY 1, 2)
SELECT * FROM c WHERE readings >= 2 AND occupied >= 0.9 * readings

WITH counted AS (
    SELECT s.LotID, r.SpotID, hour(r.RecordTimestamp) AS hr,
           CAST(date_trunc('month', r.RecordTimestamp) AS DATE) AS month,
           CASE WHEN r.AvailabilityStatus = 'Vacant' THEN 1.0 ELSE 0.0 END AS vacant
    FROM availability_record r JOIN parking_spot s ON r.SpotID = s.SpotID
    WHERE r.AvailabilityStatus IN ('Vacant', 'Occupied')
), scored AS (
    SELECT c.*,
           avg(vacant) OVER (PARTITION BY SpotID, hr ORDER BY month
                             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS spot_forecast,
           avg(vacant) OVER (PARTITION BY LotID, hr ORDER BY month
                             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS lot_forecast
    FROM counted c
)
SELECT LotID, month, count(*) AS readings, count(spot_forecast) AS scored,
       avg(vacant) FILTER (spot_forecast IS NOT NULL) AS vacant_share,
       avg((spot_forecast - vacant) ** 2) AS spot_error,
       avg((lot_forecast - vacant) ** 2) FILTER (spot_forecast IS NOT NULL) AS lot_error
FROM scored
GROUP BY LotID, month

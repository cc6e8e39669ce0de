-- Weekly visits, fees, mean closed-stay minutes and running visits per user category.
WITH w AS (
  SELECT e.DriverID, d.UserType AS user_type, CAST(date_trunc('week', e.EntryTime) AS DATE) AS week_start,
         count(*) AS visits, coalesce(sum(e.FeeCharged), 0) AS fees,
         avg(CASE WHEN e.ExitTime >= e.EntryTime THEN epoch(e.ExitTime - e.EntryTime) / 60.0 END) AS mean_stay_minutes
  FROM parking_event e JOIN driver d ON e.DriverID = d.DriverID
  WHERE e.EntryTime IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT *, sum(visits) OVER (PARTITION BY DriverID ORDER BY week_start ROWS UNBOUNDED PRECEDING) AS cumulative_visits
FROM w

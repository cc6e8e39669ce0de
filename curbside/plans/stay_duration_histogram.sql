-- Closed stays and revenue per lot in duration bands starting at 0, 15, 30, 60, 120, 240, 480 and 1440 minutes.
WITH c AS (
  SELECT s.LotID, epoch(e.ExitTime - e.EntryTime) / 60.0 AS m, e.FeeCharged
  FROM parking_event e JOIN parking_spot s ON e.SpotID = s.SpotID
  WHERE e.EntryTime IS NOT NULL AND e.ExitTime IS NOT NULL AND e.ExitTime >= e.EntryTime
)
SELECT LotID,
       CAST(CASE WHEN m >= 1440 THEN 1440 WHEN m >= 480 THEN 480 WHEN m >= 240 THEN 240 WHEN m >= 120 THEN 120
                 WHEN m >= 60 THEN 60 WHEN m >= 30 THEN 30 WHEN m >= 15 THEN 15 ELSE 0 END AS INT) AS band_min_minutes,
       count(*) AS stays, coalesce(sum(FeeCharged), 0) AS revenue
FROM c GROUP BY 1, 2

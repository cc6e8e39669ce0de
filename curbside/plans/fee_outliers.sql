-- Closed, paid stays whose fee per hour is more than three population standard deviations from the lot mean.
WITH c AS (
  SELECT e.EventID, s.LotID, CAST(e.FeeCharged AS DOUBLE) / (epoch(e.ExitTime - e.EntryTime) / 3600.0) AS rate
  FROM parking_event e JOIN parking_spot s ON e.SpotID = s.SpotID
  WHERE e.EntryTime IS NOT NULL AND e.ExitTime IS NOT NULL AND e.ExitTime > e.EntryTime AND e.FeeCharged IS NOT NULL
), st AS (SELECT LotID, avg(rate) AS mu, stddev_pop(rate) AS sd FROM c GROUP BY 1)
SELECT EventID, c.LotID, rate, (rate - mu) / sd AS z
FROM c JOIN st ON c.LotID = st.LotID
WHERE sd > 0 AND abs((rate - mu) / sd) > 3

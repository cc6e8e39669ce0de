-- Stays and revenue by lot, spot type and quarter with every subtotal.
SELECT s.LotID, s.SpotType, quarter(e.EntryTime) AS quarter,
       CAST(GROUPING(s.LotID, s.SpotType, quarter(e.EntryTime)) AS INT) AS grouping_level,
       count(*) AS stays, coalesce(sum(e.FeeCharged), 0) AS revenue
FROM parking_event e JOIN parking_spot s ON e.SpotID = s.SpotID
WHERE e.EntryTime IS NOT NULL
GROUP BY CUBE (s.LotID, s.SpotType, quarter(e.EntryTime))

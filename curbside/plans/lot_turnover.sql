-- Per lot and date: arrivals, distinct spots used and arrivals per spot of the lot.
WITH n AS (SELECT LotID, count(*) AS lot_spots FROM parking_spot GROUP BY 1),
     a AS (SELECT s.LotID, CAST(e.EntryTime AS DATE) AS day, count(*) AS arrivals, count(DISTINCT e.SpotID) AS distinct_spots_used
           FROM parking_event e JOIN parking_spot s ON e.SpotID = s.SpotID
           WHERE e.EntryTime IS NOT NULL GROUP BY 1, 2)
SELECT a.LotID, day, arrivals, distinct_spots_used, lot_spots, arrivals / lot_spots AS turnover
FROM a JOIN n ON a.LotID = n.LotID

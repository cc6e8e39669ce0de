-- Each lot's five clock hours with the most distinct spots read as occupied.
WITH o AS (
  SELECT s.LotID, date_trunc('hour', a.RecordTimestamp) AS period_start, count(DISTINCT a.SpotID) AS occupied_spots
  FROM availability_record a JOIN parking_spot s ON a.SpotID = s.SpotID
  WHERE a.AvailabilityStatus = 'Occupied'
  GROUP BY 1, 2
), n AS (SELECT LotID, count(*) AS lot_spots FROM parking_spot GROUP BY LotID),
r AS (
  SELECT o.*, row_number() OVER (PARTITION BY LotID ORDER BY occupied_spots DESC, period_start) AS rank FROM o
)
SELECT r.LotID, CAST(rank AS INT) AS rank, period_start, occupied_spots, lot_spots, occupied_spots / lot_spots AS occupied_share
FROM r JOIN n USING (LotID) WHERE rank <= 5

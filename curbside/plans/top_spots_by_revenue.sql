-- The ten highest-earning spots of each lot.
WITH p AS (SELECT s.LotID, e.SpotID, coalesce(sum(e.FeeCharged), 0) AS revenue, count(*) AS stays
           FROM parking_event e JOIN parking_spot s ON e.SpotID = s.SpotID GROUP BY 1, 2),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY LotID ORDER BY revenue DESC, stays DESC, SpotID) AS INT) AS rank FROM p)
SELECT LotID, rank, SpotID, revenue, stays FROM r WHERE rank <= 10

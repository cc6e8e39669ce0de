-- Per lot, each user category's visits, revenue and share of the lot's visits.
WITH v AS (SELECT s.LotID, e.DriverID, count(*) AS visits, coalesce(sum(e.FeeCharged), 0) AS revenue
           FROM parking_event e JOIN parking_spot s ON e.SpotID = s.SpotID GROUP BY 1, 2)
SELECT v.LotID, v.DriverID, d.UserType AS user_type, visits, revenue,
       visits / sum(visits) OVER (PARTITION BY v.LotID) AS visit_share
FROM v LEFT JOIN driver d ON v.DriverID = d.DriverID

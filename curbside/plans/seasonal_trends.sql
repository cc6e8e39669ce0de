-- Arrivals and revenue per month with the change from the previous observed month.
WITH m AS (
  SELECT year(EntryTime) AS year, month(EntryTime) AS month, count(*) AS arrivals,
         coalesce(sum(FeeCharged), 0) AS revenue
  FROM parking_event WHERE EntryTime IS NOT NULL GROUP BY 1, 2
)
SELECT year, CAST((month + 2) // 3 AS INT) AS quarter, month, arrivals, revenue,
       arrivals - lag(arrivals) OVER (ORDER BY year, month) AS arrivals_change,
       revenue - lag(revenue) OVER (ORDER BY year, month) AS revenue_change
FROM m

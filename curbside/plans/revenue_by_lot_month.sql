-- Stays, revenue and unpaid stays per lot and month of arrival.
SELECT s.LotID, l.Zone, CAST(date_trunc('month', e.EntryTime) AS DATE) AS month_start, count(*) AS stays,
       coalesce(sum(e.FeeCharged), 0) AS revenue,
       count(*) FILTER (WHERE e.FeeCharged IS NULL OR e.FeeCharged = 0) AS unpaid_stays
FROM parking_event e JOIN parking_spot s ON e.SpotID = s.SpotID
LEFT JOIN parking_lot l ON l.LotID = s.LotID
WHERE e.EntryTime IS NOT NULL
GROUP BY 1, 2, 3

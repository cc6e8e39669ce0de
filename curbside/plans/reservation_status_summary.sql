-- Per booking status: rows, distinct spots and interval anomalies.
SELECT Status, count(*) AS reservations, count(DISTINCT SpotID) AS spots,
  count(*) FILTER (WHERE StartTime IS NOT NULL AND EndTime IS NOT NULL AND EndTime < StartTime) AS inverted,
  count(*) FILTER (WHERE EndTime = StartTime) AS zero_length,
  count(*) FILTER (WHERE StartTime IS NULL OR EndTime IS NULL) AS missing_time,
  count(*) FILTER (WHERE SpotID IS NULL) AS no_spot
FROM reservation GROUP BY Status

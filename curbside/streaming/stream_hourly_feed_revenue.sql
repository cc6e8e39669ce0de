-- Stays, paid stays and amounts per reported zone and entry hour.
WITH f AS (
  SELECT Parking_Lot_Section AS zone,
    CASE WHEN regexp_full_match(Entry_Time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
         THEN date_trunc('second', TRY_CAST(Entry_Time AS TIMESTAMP) + INTERVAL 500 MILLISECOND) END AS e,
    CASE WHEN regexp_full_match(Payment_Amount, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(ROUND(COALESCE(TRY_CAST(Payment_Amount AS DECIMAL(38,20)),
                                      TRY_CAST(TRY_CAST(Payment_Amount AS DOUBLE) AS DECIMAL(38,20))), 2) AS DECIMAL(10,2)) END AS amt
  FROM parking_feed)
SELECT zone, date_trunc('hour', e) AS hour_start, count(*) AS stays, count(amt) AS paid_stays,
       CAST(coalesce(sum(amt), 0) AS DECIMAL(20,2)) AS amount
FROM f WHERE e IS NOT NULL AND zone IS NOT NULL GROUP BY 1, 2

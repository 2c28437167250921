-- Delivery hours per zone: count, mean, min, max and the value at position ceil(n/2).
WITH d AS (
  SELECT id, zone_id,
         CAST(epoch_us(actual_delivery_date) - epoch_us(pickup_date) AS DOUBLE) / 3600000000.0
           AS hours
  FROM shipments
  WHERE status = 'delivered' AND pickup_date IS NOT NULL AND actual_delivery_date IS NOT NULL
    AND actual_delivery_date >= pickup_date
), r AS (
  SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY hours, id) AS pos,
         COUNT(*) OVER (PARTITION BY zone_id) AS n
  FROM d
)
SELECT zone_id, CAST(MAX(n) AS BIGINT) AS deliveries, AVG(hours) AS mean_hours,
       MIN(hours) AS min_hours, MAX(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN hours END)
         AS median_hours,
       MAX(hours) AS max_hours
FROM r GROUP BY zone_id

-- Revenue at current tariffs and shipment count per zone id and booking month.
SELECT s.zone_id, CAST(date_trunc('month', s.created_at) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS shipment_count,
       CAST(SUM(s.weight * z.price_per_kg) AS DECIMAL(31,4)) AS revenue
FROM shipments s JOIN zones z ON s.zone_id = z.id
WHERE s.created_at IS NOT NULL
GROUP BY 1, 2

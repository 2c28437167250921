-- Per shipping account: priced shipment count, exact spend, latest booking time.
SELECT s.customer_id,
       CAST(COUNT(*) AS BIGINT) AS total_shipments,
       CAST(SUM(s.weight * z.price_per_kg) AS DECIMAL(31,4)) AS total_spent,
       MAX(s.created_at) AS last_shipment
FROM shipments s JOIN zones z ON s.zone_id = z.id
WHERE s.customer_id IS NOT NULL
GROUP BY s.customer_id

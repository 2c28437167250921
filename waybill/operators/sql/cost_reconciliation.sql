-- Shipments whose stored estimated cost differs from weight x current zone rate.
SELECT s.id, s.zone_id, s.weight, s.estimated_cost, z.price_per_kg,
       CAST(s.weight * z.price_per_kg AS DECIMAL(21,4)) AS tariff_cost,
       CAST(s.estimated_cost - s.weight * z.price_per_kg AS DECIMAL(22,4)) AS difference
FROM shipments s JOIN zones z ON s.zone_id = z.id
WHERE s.estimated_cost IS DISTINCT FROM s.weight * z.price_per_kg

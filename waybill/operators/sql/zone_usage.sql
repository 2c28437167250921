-- Shipments and weight per zone row, plus dangling zone ids named by shipments.
WITH used AS (
  SELECT zone_id, COUNT(*) AS n, SUM(weight) AS w FROM shipments
  WHERE zone_id IS NOT NULL GROUP BY zone_id
)
SELECT z.id AS zone_id, z.name AS zone_name, CAST(COALESCE(u.n, 0) AS BIGINT) AS shipment_count,
       CAST(COALESCE(u.w, 0) AS DECIMAL(20,2)) AS total_weight, COALESCE(u.n, 0) > 0 AS in_use
FROM zones z LEFT JOIN used u ON u.zone_id = z.id
UNION ALL
SELECT u.zone_id, NULL, CAST(u.n AS BIGINT), CAST(u.w AS DECIMAL(20,2)), true
FROM used u WHERE u.zone_id NOT IN (SELECT id FROM zones)

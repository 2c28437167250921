-- Shipments and booked weight per day, zone id and exact priority.
SELECT CAST(created_at AS DATE) AS day, zone_id, priority, CAST(COUNT(*) AS BIGINT) AS shipments,
       CAST(SUM(weight) AS DECIMAL(20,2)) AS total_weight
FROM shipments WHERE created_at IS NOT NULL
GROUP BY 1, 2, 3

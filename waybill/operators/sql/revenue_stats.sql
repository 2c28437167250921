-- Total revenue at current tariffs and average order value over all priced shipments.
SELECT CAST(COALESCE(SUM(s.weight * z.price_per_kg), 0) AS DECIMAL(31,4)) AS total_revenue,
       CASE WHEN COUNT(*) > 0
            THEN CAST(SUM(s.weight * z.price_per_kg) AS DOUBLE) / COUNT(*) ELSE 0.0 END
         AS average_order_value
FROM shipments s JOIN zones z ON s.zone_id = z.id

-- Customer counts by status beside revenue figures, one row.
SELECT c.total_customers, c.active_customers, c.inactive_customers,
       r.total_revenue, r.average_order_value
FROM (SELECT CAST(COUNT(*) AS BIGINT) AS total_customers,
             CAST(COUNT(CASE WHEN status = 'active' THEN 1 END) AS BIGINT) AS active_customers,
             CAST(COUNT(CASE WHEN status = 'inactive' THEN 1 END) AS BIGINT) AS inactive_customers
      FROM customers) c,
     (SELECT CAST(COALESCE(SUM(s.weight * z.price_per_kg), 0) AS DECIMAL(31,4)) AS total_revenue,
             CASE WHEN COUNT(*) > 0
                  THEN CAST(SUM(s.weight * z.price_per_kg) AS DOUBLE) / COUNT(*) ELSE 0.0 END
               AS average_order_value
      FROM shipments s JOIN zones z ON s.zone_id = z.id) r

-- Each overview customer with all its shipments, newest first, and its spend figures.
WITH spend AS (
  SELECT s.customer_id, COUNT(*) AS n, SUM(s.weight * z.price_per_kg) AS spent,
         MAX(s.created_at) AS last_at
  FROM shipments s JOIN zones z ON s.zone_id = z.id
  WHERE s.customer_id IS NOT NULL GROUP BY s.customer_id
)
SELECT c.id, c.user_id,
       COALESCE((SELECT list({'id': s.id, 'tracking_number': s.tracking_number,
                              'status': s.status, 'weight': s.weight, 'zone_id': s.zone_id,
                              'created_at': s.created_at}
                             ORDER BY s.created_at DESC NULLS FIRST, s.id DESC)
                 FROM shipments s WHERE s.customer_id = c.user_id), []) AS shipments,
       {'total_shipments': CAST(COALESCE(sp.n, 0) AS BIGINT),
        'total_spent': CAST(COALESCE(sp.spent, 0) AS DECIMAL(31,4)),
        'last_shipment': sp.last_at} AS stats
FROM customers c LEFT JOIN spend sp ON sp.customer_id = c.user_id
WHERE c.user_id IN (SELECT id FROM users)

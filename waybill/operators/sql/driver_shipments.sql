-- Shipments per driver account, newest first.
SELECT s.driver_id, s.id, s.tracking_number, s.origin, s.destination, s.status, s.created_at,
       CAST(row_number() OVER (PARTITION BY s.driver_id
                               ORDER BY s.created_at DESC NULLS FIRST, s.id DESC) AS INTEGER)
         AS position
FROM shipments s
WHERE s.driver_id IN (SELECT id FROM users WHERE role = 'driver')

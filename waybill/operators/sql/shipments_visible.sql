-- The shipments client account 3 may see, newest first.
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS position,
       id, tracking_number, origin, destination, weight, zone_id, status, customer_id, driver_id,
       created_at, updated_at
FROM shipments WHERE customer_id = 3

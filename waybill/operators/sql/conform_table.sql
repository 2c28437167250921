-- Shipments already in the canonical schema convert unchanged.
SELECT id, tracking_number, origin, destination, weight, zone_id, status, priority,
       customer_id, driver_id, estimated_cost, created_at, updated_at
FROM shipments

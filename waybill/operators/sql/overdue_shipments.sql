-- Parcels past their promised date on 1 January 2026, with their last sighting.
WITH seen AS (
  SELECT shipment_id, location, "timestamp" AS ts,
         row_number() OVER (PARTITION BY shipment_id ORDER BY "timestamp" DESC, id DESC) AS place
  FROM tracking_updates
  WHERE location <> '' AND "timestamp" <= TIMESTAMP '2026-01-01 00:00:00'
)
SELECT s.id, s.tracking_number, s.status, s.customer_id, s.driver_id, s.estimated_delivery_date,
       CAST(epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(s.estimated_delivery_date)
            AS DOUBLE) / 3600000000.0 AS hours_overdue,
       seen.location AS last_location, seen.ts AS last_seen
FROM shipments s LEFT JOIN seen ON seen.shipment_id = s.id AND seen.place = 1
WHERE s.estimated_delivery_date < TIMESTAMP '2026-01-01 00:00:00'
  AND s.actual_delivery_date IS NULL
  AND (s.status IS NULL OR s.status NOT IN ('delivered', 'returned', 'cancelled'))

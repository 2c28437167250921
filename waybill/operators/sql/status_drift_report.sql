-- Shipments whose stored status differs from their latest event's status.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shipment_id
                               ORDER BY "timestamp" DESC NULLS FIRST, id DESC) AS rn
  FROM tracking_updates WHERE shipment_id IS NOT NULL
)
SELECT s.id, s.status AS stored_status, r.status AS latest_status, r.id AS latest_event_id,
       r."timestamp" AS latest_timestamp
FROM shipments s JOIN ranked r ON r.shipment_id = s.id AND r.rn = 1
WHERE s.status IS DISTINCT FROM r.status

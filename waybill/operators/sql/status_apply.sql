-- Shipments after a batch of status changes: the accepted change with the greatest (ts, seq)
-- per shipment sets status and updated_at unless it is older than the stored updated_at.
WITH c AS (
  SELECT seq, any_value(shipment_id) AS shipment_id, any_value(status) AS status,
         any_value(ts) AS ts
  FROM status_changes GROUP BY seq
), ok AS (
  SELECT c.* FROM c JOIN shipments s ON s.id = c.shipment_id
  WHERE c.shipment_id <> 0 AND c.status IS NOT NULL AND c.status <> '' AND c.ts IS NOT NULL
), win AS (
  SELECT shipment_id, ts, status FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY ts DESC, seq DESC) AS rn
    FROM ok) WHERE rn = 1
)
SELECT s.id,
       CASE WHEN w.shipment_id IS NOT NULL AND (s.updated_at IS NULL OR w.ts >= s.updated_at)
            THEN w.status ELSE s.status END AS status,
       CASE WHEN w.shipment_id IS NOT NULL AND (s.updated_at IS NULL OR w.ts >= s.updated_at)
            THEN w.ts ELSE s.updated_at END AS updated_at
FROM shipments s LEFT JOIN win w ON w.shipment_id = s.id

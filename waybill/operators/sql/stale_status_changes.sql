-- Accepted status changes that were logged but did not set their shipment's status.
WITH c AS (
  SELECT seq, any_value(shipment_id) AS shipment_id, any_value(status) AS status,
         any_value(ts) AS ts
  FROM status_changes GROUP BY seq
), ok AS (
  SELECT c.*, s.updated_at AS stored FROM c JOIN shipments s ON s.id = c.shipment_id
  WHERE c.shipment_id <> 0 AND c.status IS NOT NULL AND c.status <> '' AND c.ts IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY ts DESC, seq DESC) AS rn FROM ok
)
SELECT seq, shipment_id, ts,
       CASE WHEN stored IS NOT NULL AND ts < stored THEN 'older_than_stored'
            ELSE 'superseded' END AS reason
FROM ranked WHERE (stored IS NOT NULL AND ts < stored) OR rn > 1

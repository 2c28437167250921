-- One notification per accepted status change whose parcel belongs to an account.
WITH c AS (
  SELECT DISTINCT seq, shipment_id, status, ts, received_at FROM status_changes
), told AS (
  SELECT c.seq, c.status, c.received_at, s.id AS shipment_id, s.tracking_number, s.customer_id
  FROM c JOIN shipments s ON s.id = c.shipment_id JOIN users u ON u.id = s.customer_id
  WHERE c.shipment_id <> 0 AND c.status <> '' AND c.ts IS NOT NULL
)
SELECT seq, (SELECT COALESCE(MAX(id), 0) FROM notifications) + row_number() OVER (ORDER BY seq)
         AS id,
       customer_id AS user_id, 'Parcel update' AS title,
       'Parcel ' || tracking_number || ' is now: ' || status AS message, 'info' AS type,
       FALSE AS is_read, shipment_id AS related_shipment_id, received_at AS created_at
FROM told

-- Public tracking lookups: screen the number, find the parcel, return its zone and timeline.
WITH lookups AS (
  SELECT seq, path_arg AS tracking_number,
         COALESCE(starts_with(path_arg, 'GEX') AND octet_length(encode(path_arg)) = 11, false)
           AS ok
  FROM api_requests WHERE action = 'GET /shipments/{tracking_number}'
), matched AS (
  SELECT l.seq, MIN(s.id) AS shipment_id
  FROM lookups l JOIN shipments s ON s.tracking_number = l.tracking_number
  WHERE l.ok GROUP BY l.seq
)
SELECT l.seq, l.tracking_number,
       CASE WHEN NOT l.ok THEN 'invalid' WHEN m.shipment_id IS NULL THEN 'not_found'
            ELSE 'found' END AS outcome,
       m.shipment_id, s.status,
       CASE WHEN z.id IS NOT NULL THEN {'id': z.id, 'name': z.name,
                                        'price_per_kg': z.price_per_kg} END AS zone,
       CASE WHEN m.shipment_id IS NOT NULL THEN
         COALESCE((SELECT list({'id': t.id, 'status': t.status, 'location': t.location,
                                'timestamp': t."timestamp", 'created_at': t.created_at}
                               ORDER BY t."timestamp" DESC NULLS FIRST, t.id DESC)
                   FROM tracking_updates t WHERE t.shipment_id = m.shipment_id), []) END
         AS tracking_updates
FROM lookups l LEFT JOIN matched m ON m.seq = l.seq
LEFT JOIN shipments s ON s.id = m.shipment_id
LEFT JOIN zones z ON z.id = s.zone_id

-- One nested record per shipment: main fields, zone, and the timeline newest first.
SELECT s.id AS shipment_id, s.tracking_number, s.status, s.customer_id, s.driver_id, s.weight,
       s.created_at,
       CASE WHEN z.id IS NOT NULL THEN {'id': z.id, 'name': z.name,
                                        'price_per_kg': z.price_per_kg} END AS zone,
       COALESCE((SELECT list({'id': t.id, 'status': t.status, 'location': t.location,
                              'timestamp': t."timestamp", 'created_at': t.created_at}
                             ORDER BY t."timestamp" DESC NULLS FIRST, t.id DESC)
                 FROM tracking_updates t WHERE t.shipment_id = s.id), []) AS tracking_updates
FROM shipments s LEFT JOIN zones z ON z.id = s.zone_id

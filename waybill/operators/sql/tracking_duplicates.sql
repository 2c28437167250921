-- Double scans: events equal in shipment, status, place and time (nulls equal).
SELECT shipment_id, status, location, "timestamp", CAST(COUNT(*) AS BIGINT) AS copies,
       list(id ORDER BY id) AS event_ids, MIN(created_at) AS first_created_at
FROM tracking_updates
GROUP BY shipment_id, status, location, "timestamp"
HAVING COUNT(*) >= 2

-- The tracking log as stored.
SELECT id, shipment_id, status, location, coordinates, description, driver_notes, photo_url,
       temperature, humidity, "timestamp", created_by, created_at
FROM tracking_updates

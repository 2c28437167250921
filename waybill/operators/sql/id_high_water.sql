-- Highest id per table, or 1 for an empty or absent table.
SELECT 'users' AS table_name, CAST(COALESCE(MAX(id), 1) AS BIGINT) AS high_water FROM users
UNION ALL SELECT 'zones', COALESCE(MAX(id), 1) FROM zones
UNION ALL SELECT 'customers', COALESCE(MAX(id), 1) FROM customers
UNION ALL SELECT 'customer_addresses', COALESCE(MAX(id), 1) FROM customer_addresses
UNION ALL SELECT 'drivers', COALESCE(MAX(id), 1) FROM drivers
UNION ALL SELECT 'shipments', COALESCE(MAX(id), 1) FROM shipments
UNION ALL SELECT 'tracking_updates', COALESCE(MAX(id), 1) FROM tracking_updates
UNION ALL SELECT 'driver_ratings', COALESCE(MAX(id), 1) FROM driver_ratings
UNION ALL SELECT 'notifications', COALESCE(MAX(id), 1) FROM notifications
UNION ALL SELECT 'system_settings', 1

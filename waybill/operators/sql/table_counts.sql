-- Row counts of the eight tables of the reset report (system_settings is absent: 0).
SELECT 'customer_addresses' AS table_name, CAST(COUNT(*) AS BIGINT) AS record_count
FROM customer_addresses
UNION ALL SELECT 'customers', COUNT(*) FROM customers
UNION ALL SELECT 'drivers', COUNT(*) FROM drivers
UNION ALL SELECT 'shipments', COUNT(*) FROM shipments
UNION ALL SELECT 'system_settings', 0
UNION ALL SELECT 'tracking_updates', COUNT(*) FROM tracking_updates
UNION ALL SELECT 'users', COUNT(*) FROM users
UNION ALL SELECT 'zones', COUNT(*) FROM zones

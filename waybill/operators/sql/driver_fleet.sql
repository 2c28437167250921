-- Driver accounts with their profiles, defaults for accounts without one.
SELECT u.id AS user_id, u.name, u.email, d.id AS profile_id,
       CASE WHEN d.id IS NULL THEN 'available' ELSE d.status END AS status,
       CASE WHEN d.id IS NULL THEN CAST(0 AS DECIMAL(3,2)) ELSE d.rating END AS rating,
       CAST(CASE WHEN d.id IS NULL THEN 0 ELSE d.total_deliveries END AS INTEGER)
         AS total_deliveries,
       d.vehicle_type, d.current_location
FROM users u LEFT JOIN drivers d ON d.user_id = u.id
WHERE u.role = 'driver'

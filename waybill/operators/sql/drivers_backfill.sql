-- Profiles with declared defaults for driver accounts without one.
SELECT (SELECT COALESCE(MAX(id), 0) FROM drivers) + row_number() OVER (ORDER BY u.id) AS id,
       u.id AS user_id, 'available' AS status, CAST(0 AS DECIMAL(3,2)) AS rating,
       CAST(0 AS INTEGER) AS total_deliveries, CAST(0 AS INTEGER) AS successful_deliveries,
       DATE '2024-02-01' AS hire_date, TIMESTAMP '2024-02-01 00:00:00' AS created_at
FROM users u
WHERE u.role = 'driver' AND u.id NOT IN (SELECT user_id FROM drivers WHERE user_id IS NOT NULL)

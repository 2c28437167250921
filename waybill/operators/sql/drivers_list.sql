-- Driver accounts, newest first, with placeholder status, rating and delivery count.
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS position,
       id, name, email, role, created_at, updated_at, 'available' AS status, 4.5 AS rating,
       CAST(0 AS INTEGER) AS total_deliveries
FROM users WHERE role = 'driver'

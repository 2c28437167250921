-- Driver account count beside the list endpoint's placeholder figures.
SELECT CAST(COUNT(*) AS BIGINT) AS total_drivers, CAST(COUNT(*) AS BIGINT) AS available_drivers,
       CAST(0 AS BIGINT) AS busy_drivers, CAST(0 AS BIGINT) AS offline_drivers,
       CAST(0 AS BIGINT) AS total_deliveries, 4.5 AS average_rating
FROM users WHERE role = 'driver'

-- Fleet statistics from real driver profiles.
WITH f AS (
  SELECT d.id AS profile_id,
         CASE WHEN d.id IS NULL THEN 'available' ELSE d.status END AS status,
         d.rating, CASE WHEN d.id IS NULL THEN 0 ELSE d.total_deliveries END AS total_deliveries
  FROM users u LEFT JOIN drivers d ON d.user_id = u.id WHERE u.role = 'driver'
)
SELECT CAST(COUNT(*) AS BIGINT) AS total_drivers,
       CAST(COUNT(CASE WHEN status = 'available' THEN 1 END) AS BIGINT) AS available_drivers,
       CAST(COUNT(CASE WHEN status = 'busy' THEN 1 END) AS BIGINT) AS busy_drivers,
       CAST(COUNT(CASE WHEN status = 'offline' THEN 1 END) AS BIGINT) AS offline_drivers,
       CAST(COALESCE(SUM(total_deliveries), 0) AS BIGINT) AS total_deliveries,
       AVG(CASE WHEN profile_id IS NOT NULL THEN CAST(rating AS DOUBLE) END) AS average_rating
FROM f

-- Account counts: total, per exact role, active and inactive.
SELECT CAST(COUNT(*) AS BIGINT) AS total_users,
       CAST(COUNT(CASE WHEN role = 'admin' THEN 1 END) AS BIGINT) AS admin_users,
       CAST(COUNT(CASE WHEN role = 'driver' THEN 1 END) AS BIGINT) AS driver_users,
       CAST(COUNT(CASE WHEN role = 'client' THEN 1 END) AS BIGINT) AS client_users,
       CAST(COUNT(CASE WHEN is_active THEN 1 END) AS BIGINT) AS active_users,
       CAST(COUNT(CASE WHEN NOT is_active THEN 1 END) AS BIGINT) AS inactive_users
FROM users

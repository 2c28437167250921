-- Public profile per distinct requesting account id, or not_found.
SELECT k.actor_id AS key_id, CASE WHEN u.id IS NOT NULL THEN 'found' ELSE 'not_found' END AS outcome,
       u.name, u.email, u.role, u.created_at, u.updated_at
FROM (SELECT DISTINCT actor_id FROM api_requests WHERE actor_id IS NOT NULL) k
LEFT JOIN users u ON u.id = k.actor_id

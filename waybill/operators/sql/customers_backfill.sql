-- Profiles for client accounts without one; accounts without a phone are skipped.
WITH todo AS (
  SELECT u.id AS user_id, u.name, u.phone,
         CASE WHEN u.phone IS NOT NULL AND u.phone <> '' THEN 'accepted' ELSE 'invalid' END
           AS outcome
  FROM users u
  WHERE u.role = 'client' AND u.id NOT IN (SELECT user_id FROM customers
                                           WHERE user_id IS NOT NULL)
)
SELECT user_id, outcome,
       CASE WHEN outcome = 'accepted' THEN
         (SELECT COALESCE(MAX(id), 0) FROM customers)
         + row_number() OVER (PARTITION BY outcome ORDER BY user_id) END AS id,
       CASE WHEN name LIKE '%Client%' THEN name || ' Corporation'
            ELSE name || ' Enterprises' END AS company_name,
       name AS contact_person,
       CASE WHEN outcome = 'accepted' THEN phone END AS phone,
       'active' AS status
FROM todo

-- Outcome of every listed account and setting; the settings table starts empty.
WITH rows AS (
  SELECT 'users' AS table_name, seq, email AS key,
         name IS NULL OR email IS NULL OR password_hash IS NULL
         OR COALESCE(role NOT IN ('admin', 'driver', 'client'), TRUE) AS broken,
         EXISTS (SELECT 1 FROM users u WHERE u.email = s.email) AS stored,
         (SELECT COALESCE(MAX(id), 0) FROM users) AS base
  FROM seed_users s
  UNION ALL
  SELECT 'system_settings', seq, key, key IS NULL, FALSE, 0 FROM seed_settings
), decided AS (
  SELECT *, CASE WHEN broken THEN 'constraint'
                 WHEN stored OR seq > MIN(CASE WHEN NOT broken THEN seq END)
                                      OVER (PARTITION BY table_name, key) THEN 'skipped'
                 ELSE 'inserted' END AS outcome
  FROM rows
)
SELECT table_name, seq, key, outcome,
       CASE WHEN outcome = 'inserted' THEN CAST(base + row_number() OVER (
         PARTITION BY table_name, outcome ORDER BY seq) AS BIGINT) END AS id
FROM decided

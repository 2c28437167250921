-- Public columns of every account, numbered newest first.
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS position,
       id, name, email, role, created_at, updated_at
FROM users

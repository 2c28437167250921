-- Normalized emails (trimmed, lower case) shared by two or more distinct stored emails.
SELECT lower(trim(email)) AS normalized_email, CAST(COUNT(*) AS BIGINT) AS user_count,
       list(id ORDER BY id) AS user_ids
FROM users WHERE email IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT email) >= 2

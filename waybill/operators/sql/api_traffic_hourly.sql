-- Requests per route and hour, anonymous ones and ones with a body.
SELECT action, date_trunc('hour', received_at) AS hour, CAST(COUNT(*) AS BIGINT) AS requests,
       CAST(COUNT(CASE WHEN actor_id IS NULL THEN 1 END) AS BIGINT) AS anonymous,
       CAST(COUNT(CASE WHEN body IS NOT NULL AND body <> '' THEN 1 END) AS BIGINT) AS with_body
FROM api_requests GROUP BY 1, 2

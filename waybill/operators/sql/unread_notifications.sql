-- Unread notification count and latest unread time per account.
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS unread, MAX(created_at) AS latest_unread_at
FROM notifications WHERE user_id IS NOT NULL AND is_read = false
GROUP BY user_id

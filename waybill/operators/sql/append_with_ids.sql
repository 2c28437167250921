-- Dense new ids above the event log's largest id for the distinct status-feed messages.
SELECT seq, (SELECT COALESCE(MAX(id), 0) FROM tracking_updates)
            + row_number() OVER (ORDER BY seq) AS id
FROM (SELECT DISTINCT seq FROM status_changes WHERE seq IS NOT NULL)

-- Events per location and event hour; late scans count in their event hour.
SELECT location, date_trunc('hour', "timestamp") AS window_start,
       CAST(COUNT(*) AS BIGINT) AS events
FROM tracking_updates WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2

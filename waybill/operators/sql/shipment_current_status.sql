-- Latest event per shipment id (timestamp desc, nulls first, then id desc) and event count.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shipment_id
                               ORDER BY "timestamp" DESC NULLS FIRST, id DESC) AS rn,
         COUNT(*) OVER (PARTITION BY shipment_id) AS n
  FROM tracking_updates WHERE shipment_id IS NOT NULL
)
SELECT shipment_id, id AS event_id, status, location, "timestamp", CAST(n AS BIGINT) AS events
FROM ranked WHERE rn = 1

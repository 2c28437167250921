-- Events of the shipments named by tracking-history lookups, numbered newest first.
WITH ids AS (
  SELECT DISTINCT TRY_CAST(path_arg AS BIGINT) AS shipment_id FROM api_requests
  WHERE action = 'GET /shipments/{id}/tracking-history'
    AND regexp_full_match(path_arg, '[+-]?[0-9]+')
)
SELECT t.id, t.shipment_id, t.status, t.location, t."timestamp", t.created_at,
       CAST(row_number() OVER (PARTITION BY t.shipment_id
                               ORDER BY t."timestamp" DESC NULLS FIRST, t.id DESC) AS INTEGER)
         AS position
FROM tracking_updates t JOIN ids ON ids.shipment_id = t.shipment_id

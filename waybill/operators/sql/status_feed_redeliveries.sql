-- Status feed messages delivered on more than one row.
SELECT seq, CAST(COUNT(*) AS BIGINT) AS copies, any_value(shipment_id) AS shipment_id,
       any_value(received_at) AS received_at
FROM status_changes GROUP BY seq HAVING COUNT(*) > 1

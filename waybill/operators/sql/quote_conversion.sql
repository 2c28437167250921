-- Priced quotes of known accounts with the shipments credited to them: each shipment goes to its
-- sender's latest quote for the same zone that is not later than the booking.
WITH quotes AS (
  SELECT DISTINCT seq, received_at, actor_id, zone_id
  FROM quote_requests
  WHERE actor_id IS NOT NULL AND zone_id <> 0 AND weight > 0 AND zone_id IN (SELECT id FROM zones)
), booked AS (
  SELECT *, row_number() OVER () AS row_no FROM shipments
), credited AS (
  SELECT q.seq, b.id, b.weight, b.created_at
  FROM booked b JOIN quotes q
    ON q.actor_id = b.customer_id AND q.zone_id = b.zone_id AND q.received_at <= b.created_at
  QUALIFY row_number() OVER (PARTITION BY b.row_no ORDER BY q.received_at DESC, q.seq DESC) = 1
)
SELECT q.seq, q.received_at, q.actor_id, q.zone_id, count(c.seq) AS bookings,
       CAST(coalesce(sum(c.weight), 0) AS DECIMAL(20, 2)) AS booked_weight,
       first(c.id ORDER BY c.created_at, c.id) AS first_shipment_id,
       date_diff('microsecond', q.received_at, min(c.created_at)) / 3.6e9 AS hours_to_booking
FROM quotes q LEFT JOIN credited c USING (seq)
GROUP BY q.seq, q.received_at, q.actor_id, q.zone_id

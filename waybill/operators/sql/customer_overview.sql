-- Customer overview: every profile whose account exists, with account name/email and spend
-- at current tariffs over priced shipments (zone exists), aggregated per shipping user.
WITH spend AS (
  SELECT s.customer_id,
         COUNT(*) AS total_shipments,
         SUM(s.weight * z.price_per_kg) AS total_spent,
         MAX(s.created_at) AS last_shipment
  FROM shipments s JOIN zones z ON s.zone_id = z.id
  WHERE s.customer_id IS NOT NULL
  GROUP BY s.customer_id
)
SELECT c.id, c.user_id, c.company_name, c.contact_person, c.phone, c.alternate_phone, c.website,
       c.tax_id, c.business_type, c.status, c.credit_limit, c.payment_terms, c.notes,
       c.created_at, c.updated_at, u.name, u.email,
       CAST(COALESCE(sp.total_shipments, 0) AS BIGINT) AS total_shipments,
       CAST(COALESCE(sp.total_spent, 0) AS DECIMAL(31,4)) AS total_spent,
       sp.last_shipment
FROM customers c
JOIN users u ON c.user_id = u.id
LEFT JOIN spend sp ON sp.customer_id = c.user_id

-- The ten customers of the overview with the largest spend, ties to the smaller id.
WITH spend AS (
  SELECT s.customer_id, COUNT(*) AS n, SUM(s.weight * z.price_per_kg) AS spent,
         MAX(s.created_at) AS last_at
  FROM shipments s JOIN zones z ON s.zone_id = z.id
  WHERE s.customer_id IS NOT NULL GROUP BY s.customer_id
), o AS (
  SELECT c.id, c.user_id, c.company_name, u.name, u.email,
         CAST(COALESCE(sp.n, 0) AS BIGINT) AS total_shipments,
         CAST(COALESCE(sp.spent, 0) AS DECIMAL(31,4)) AS total_spent, sp.last_at AS last_shipment
  FROM customers c JOIN users u ON c.user_id = u.id
  LEFT JOIN spend sp ON sp.customer_id = c.user_id
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, id) AS INTEGER) AS rank, *
  FROM o) WHERE rank <= 10

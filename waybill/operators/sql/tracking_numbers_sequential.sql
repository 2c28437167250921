-- Every shipment numbered by booking time (nulls last), then id, as GEX plus eight digits.
SELECT id, n, 'GEX' || lpad(CAST(n AS VARCHAR), 8, '0') AS tracking_number
FROM (SELECT id, row_number() OVER (ORDER BY created_at ASC NULLS LAST, id) AS n
      FROM shipments)

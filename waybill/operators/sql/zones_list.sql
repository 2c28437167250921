-- Every zone, numbered by name in byte order, then id.
SELECT CAST(row_number() OVER (ORDER BY name, id) AS INTEGER) AS position,
       id, name, price_per_kg, created_at, updated_at
FROM zones

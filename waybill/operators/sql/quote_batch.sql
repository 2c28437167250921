-- Quote per request: validate, find the zone by id, price as a double product.
SELECT q.seq,
       CASE WHEN q.zone_id IS NULL OR q.zone_id = 0 OR q.weight IS NULL OR NOT (q.weight > 0)
              THEN 'invalid'
            WHEN z.id IS NULL THEN 'not_found' ELSE 'ok' END AS outcome,
       q.weight, q.zone_id,
       CASE WHEN q.zone_id <> 0 AND q.weight > 0 THEN z.name END AS zone_name,
       CASE WHEN q.zone_id <> 0 AND q.weight > 0 THEN CAST(z.price_per_kg AS DOUBLE) END
         AS price_per_kg,
       CASE WHEN q.zone_id <> 0 AND q.weight > 0 THEN q.weight * CAST(z.price_per_kg AS DOUBLE) END
         AS total_price
FROM quote_requests q LEFT JOIN zones z ON z.id = q.zone_id

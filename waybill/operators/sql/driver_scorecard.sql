-- Per driver user id: shipments assigned and delivered, valid ratings and their mean.
WITH s AS (
  SELECT driver_id, COUNT(*) AS assigned,
         COUNT(CASE WHEN status = 'delivered' THEN 1 END) AS delivered
  FROM shipments WHERE driver_id IS NOT NULL GROUP BY driver_id
), r AS (
  SELECT driver_id, COUNT(CASE WHEN rating BETWEEN 1 AND 5 THEN 1 END) AS ratings,
         AVG(CASE WHEN rating BETWEEN 1 AND 5 THEN CAST(rating AS DOUBLE) END) AS average_rating
  FROM driver_ratings WHERE driver_id IS NOT NULL GROUP BY driver_id
)
SELECT COALESCE(s.driver_id, r.driver_id) AS driver_id,
       CAST(COALESCE(s.assigned, 0) AS BIGINT) AS assigned,
       CAST(COALESCE(s.delivered, 0) AS BIGINT) AS delivered,
       CAST(COALESCE(r.ratings, 0) AS BIGINT) AS ratings, r.average_rating
FROM s FULL OUTER JOIN r ON s.driver_id = r.driver_id

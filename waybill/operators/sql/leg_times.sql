-- Hours between neighbouring scans at different places, per pair of places.
WITH e AS (
  SELECT shipment_id, location, "timestamp" AS ts,
         lead(location) OVER w AS to_location, lead("timestamp") OVER w AS arrived
  FROM tracking_updates
  WHERE shipment_id IS NOT NULL AND location IS NOT NULL AND "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY shipment_id ORDER BY "timestamp", id)
), legs AS (
  SELECT location AS from_location, to_location,
         CAST(epoch_us(arrived) - epoch_us(ts) AS DOUBLE) / 3600000000.0 AS hours
  FROM e WHERE location <> to_location
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY from_location, to_location ORDER BY hours) AS place,
         COUNT(*) OVER (PARTITION BY from_location, to_location) AS n
  FROM legs
)
SELECT from_location, to_location, COUNT(*) AS legs, AVG(hours) AS mean_hours,
       MAX(CASE WHEN place = CAST(ceil(n / 2.0) AS BIGINT) THEN hours END) AS median_hours,
       MAX(hours) AS max_hours
FROM placed GROUP BY from_location, to_location

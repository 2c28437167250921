-- Every parcel on every day from its first update on, in the status of its latest update so far.
WITH u AS (
  SELECT id, shipment_id, status, "timestamp" AS ts FROM tracking_updates
  WHERE shipment_id IS NOT NULL AND "timestamp" IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series(CAST(MIN(ts) AS DATE), CAST(MAX(ts) AS DATE),
                                     INTERVAL 1 DAY)) AS DATE) AS day FROM u
), ends AS (
  SELECT shipment_id, CAST(ts AS DATE) AS day, arg_max(status, (ts, id)) AS status
  FROM u GROUP BY 1, 2
), spans AS (
  SELECT status, day, lead(day) OVER (PARTITION BY shipment_id ORDER BY day) AS until FROM ends
)
SELECT d.day, s.status, COUNT(*) AS parcels
FROM spans s JOIN days d ON d.day >= s.day AND (s.until IS NULL OR d.day < s.until)
GROUP BY d.day, s.status

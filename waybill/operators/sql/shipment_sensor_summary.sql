-- Sensor reading summary per parcel over events with a temperature or humidity.
SELECT shipment_id, CAST(COUNT(*) AS BIGINT) AS readings,
       MIN(temperature) AS min_temperature, MAX(temperature) AS max_temperature,
       AVG(CAST(temperature AS DOUBLE)) AS avg_temperature,
       MIN(humidity) AS min_humidity, MAX(humidity) AS max_humidity
FROM tracking_updates
WHERE shipment_id IS NOT NULL AND (temperature IS NOT NULL OR humidity IS NOT NULL)
GROUP BY shipment_id

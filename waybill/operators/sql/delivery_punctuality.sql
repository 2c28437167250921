SELECT CAST(date_trunc('month', actual_delivery_date) AS DATE) AS month, zone_id,
       count(*) AS deliveries,
       count(*) FILTER (actual_delivery_date <= estimated_delivery_date) AS on_time,
       count(*) FILTER (actual_delivery_date > estimated_delivery_date) AS late,
       count(*) FILTER (estimated_delivery_date IS NULL) AS unpromised,
       CAST(on_time AS DOUBLE) / nullif(on_time + late, 0) AS on_time_share,
       avg(date_diff('microsecond', estimated_delivery_date, actual_delivery_date) / 3.6e9)
           FILTER (actual_delivery_date > estimated_delivery_date) AS mean_delay_hours
FROM shipments
WHERE status = 'delivered' AND actual_delivery_date IS NOT NULL
GROUP BY ALL

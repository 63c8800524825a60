SELECT metric_name, avg(metric_value) AS avg_value, count(*) AS total_readings, max(last_updated_at) AS last_reading_at
FROM sensor_master
GROUP BY ALL

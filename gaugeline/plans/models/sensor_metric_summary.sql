SELECT sensor_id, metric_name AS metric_type, count(*) AS total_readings, avg(metric_value) AS avg_reading_value,
       max(metric_value) AS peak_reading_value, count(*) FILTER (metric_value > 90) AS health_status_count
FROM silver_readings
GROUP BY ALL

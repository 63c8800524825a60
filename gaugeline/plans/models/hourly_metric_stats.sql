SELECT sensor_id, metric_name, date_trunc('hour', ingestion_timestamp) AS observation_hour,
       avg(metric_value) AS avg_reading, max(metric_value) AS max_reading, min(metric_value) AS min_reading,
       count(*) AS reading_count, 'NORMAL' AS health_status,
       CASE WHEN metric_name = 'TEMPERATURE' AND max_reading > 80 THEN 'CRITICAL'
            WHEN metric_name = 'VIBRATION' AND max_reading > 5 THEN 'MAINTENANCE_REQUIRED'
            ELSE 'NORMAL' END AS intended_status
FROM silver_readings
GROUP BY sensor_id, metric_name, observation_hour

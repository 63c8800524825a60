SELECT sensor_id, row_number() OVER (ORDER BY sensor_id) AS list_position, count(DISTINCT metric_name) AS metric_count,
       min(ingestion_timestamp) AS first_reading_at, max(ingestion_timestamp) AS last_reading_at
FROM silver_readings
GROUP BY sensor_id

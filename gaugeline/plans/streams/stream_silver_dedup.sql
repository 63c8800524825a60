SELECT DISTINCT sensor_id, metric_name, metric_value, ingestion_timestamp
FROM silver_readings

SELECT DISTINCT ON (sensor_id, metric_name)
       sensor_id, metric_name, metric_value, ingestion_timestamp AS last_updated_at,
       CASE WHEN metric_value > 90 THEN 'CRITICAL' WHEN metric_value > 75 THEN 'WARNING' ELSE 'HEALTHY' END
           AS health_status
FROM silver_readings
WHERE metric_name IS NOT NULL AND metric_value IS NOT NULL AND ingestion_timestamp IS NOT NULL
ORDER BY ingestion_timestamp DESC, partition_id DESC, message_offset DESC

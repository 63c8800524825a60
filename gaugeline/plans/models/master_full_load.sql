SELECT DISTINCT ON (sensor_id) sensor_id, metric_name, metric_value, last_updated_at
FROM bronze_readings
ORDER BY last_updated_at DESC NULLS FIRST, partition_id DESC, message_offset DESC

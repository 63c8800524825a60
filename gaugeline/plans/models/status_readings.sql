SELECT partition_id, message_offset, sensor_id, metric_name, metric_value, status, reading_time AS ingestion_ts
FROM decoded_messages
WHERE reason IS NULL

SELECT partition_id, message_offset, sensor_id, clean_name AS metric_name, metric_value,
       reading_time AS ingestion_timestamp
FROM decoded_messages
WHERE reason IS NULL AND sensor_id IS NOT NULL

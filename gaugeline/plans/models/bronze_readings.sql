SELECT partition_id, message_offset, sensor_id, metric_name, metric_value, reading_time AS last_updated_at
FROM decoded_messages
WHERE reason IS NULL

SELECT DISTINCT partition_id, message_offset, 'sensor_stream' AS topic, create_time, message_key, payload
FROM sensor_messages

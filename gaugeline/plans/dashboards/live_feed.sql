SELECT row_number() OVER (ORDER BY ingestion_ts DESC NULLS FIRST, partition_id DESC, message_offset DESC)::INTEGER
           AS feed_rank,
       sensor_id, metric_name, metric_value AS current_value, status, ingestion_ts AS ts
FROM status_readings
QUALIFY feed_rank <= 200

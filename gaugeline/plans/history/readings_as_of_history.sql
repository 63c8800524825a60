SELECT DISTINCT ON (partition_id, message_offset)
       partition_id, message_offset, r.sensor_id, r.metric_value, r.ingestion_timestamp,
       h.valid_from AS version_from, h.metric_value AS version_value
FROM silver_readings r
LEFT JOIN sensor_history h
    ON h.sensor_id = r.sensor_id AND valid_from <= r.ingestion_timestamp
   AND r.ingestion_timestamp < coalesce(valid_to, 'infinity')
ORDER BY version_from DESC, version_value DESC NULLS LAST

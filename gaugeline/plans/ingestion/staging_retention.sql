SELECT sensor_id, metric_name, metric_value, ingestion_timestamp, metadata_filename, load_timestamp,
       CASE WHEN load_timestamp >= TIMESTAMP '2024-03-08' THEN 'recent'
            WHEN sensor_id IS NOT NULL AND rank() OVER newest_first = 1 THEN 'pinned'
            ELSE 'cold' END AS tier
FROM staged_readings
WINDOW newest_first AS (
    PARTITION BY sensor_id
    ORDER BY ingestion_timestamp DESC NULLS FIRST, metric_value DESC NULLS LAST, metric_name DESC NULLS LAST
)

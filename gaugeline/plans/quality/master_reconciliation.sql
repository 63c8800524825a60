WITH latest AS (
    SELECT DISTINCT ON (sensor_id) sensor_id, ingestion_timestamp AS staged_at, metric_value AS staged_value
    FROM staged_readings
    WHERE sensor_id IS NOT NULL AND ingestion_timestamp IS NOT NULL
    ORDER BY ingestion_timestamp DESC, metric_value DESC NULLS LAST
)
SELECT coalesce(s.sensor_id, m.sensor_id) AS sensor_id,
       CASE WHEN m.sensor_id IS NULL THEN 'missing_in_master'
            WHEN s.sensor_id IS NULL THEN 'missing_in_staging'
            WHEN last_updated_at IS NULL OR last_updated_at < staged_at THEN 'master_behind'
            WHEN last_updated_at > staged_at THEN 'master_ahead'
            WHEN staged_value IS DISTINCT FROM metric_value THEN 'value_differs'
            ELSE 'equal' END AS outcome,
       staged_at, staged_value, last_updated_at AS master_at, metric_value AS master_value
FROM latest s
FULL JOIN sensor_master m ON s.sensor_id = m.sensor_id

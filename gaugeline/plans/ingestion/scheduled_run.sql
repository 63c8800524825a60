-- The run when a batch file is waiting. Only the start of each version matters to the result.
WITH source AS (
    SELECT DISTINCT ON (sensor_id) sensor_id, metric_value
    FROM (SELECT * FROM staged_readings UNION ALL BY NAME SELECT * FROM stage_bulk_load)
    WHERE sensor_id IS NOT NULL
    ORDER BY ingestion_timestamp DESC NULLS FIRST, metric_value DESC NULLS LAST
), versions AS (
    SELECT sensor_id, valid_from FROM sensor_history
    UNION ALL
    SELECT sensor_id, TIMESTAMP '2024-03-15'
    FROM source s
    ANTI JOIN sensor_history h
        ON h.sensor_id = s.sensor_id AND h.valid_to IS NULL AND h.metric_value IS NOT DISTINCT FROM s.metric_value
)
SELECT m.sensor_id, metric_name, metric_value AS current_value,
       CASE WHEN metric_value > 90 THEN 'CRITICAL' WHEN metric_value > 75 THEN 'WARNING' ELSE 'HEALTHY' END
           AS current_health_status,
       nullif(count(valid_from), 0) AS version_count, min(valid_from) AS first_seen, max(valid_from) AS last_change
FROM master_merge m
LEFT JOIN versions USING (sensor_id)
GROUP BY ALL

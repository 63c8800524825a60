WITH source AS (
    SELECT DISTINCT ON (sensor_id) sensor_id, metric_name, metric_value, ingestion_timestamp
    FROM staged_readings
    WHERE sensor_id IS NOT NULL
    ORDER BY ingestion_timestamp DESC NULLS FIRST, metric_value DESC NULLS LAST, metric_name DESC NULLS LAST
), earlier AS (
    SELECT h.* REPLACE (coalesce(valid_to, CASE WHEN s.sensor_id IS NULL THEN TIMESTAMP '2024-03-15' END) AS valid_to)
    FROM sensor_history h
    LEFT JOIN source s ON s.sensor_id = h.sensor_id AND s.metric_value IS NOT DISTINCT FROM h.metric_value
)
SELECT * FROM earlier
UNION ALL BY NAME
SELECT *, TIMESTAMP '2024-03-15' AS valid_from
FROM source
ANTI JOIN (FROM earlier WHERE valid_to IS NULL) USING (sensor_id)

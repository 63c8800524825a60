WITH candidates AS (
    SELECT sensor_id, metric_name, ingestion_timestamp, metric_value, 1 AS trust FROM silver_readings
    UNION ALL SELECT sensor_id, metric_name, ingestion_timestamp, metric_value, 2 FROM clean_staged_readings
    UNION ALL SELECT sensor_id, metric_name, ingestion_timestamp, metric_value, 3 FROM wide_to_long
)
SELECT sensor_id, metric_name, ingestion_timestamp,
       first(metric_value ORDER BY trust, metric_value DESC) AS metric_value,
       ['stream', 'staging', 'batch'][min(trust)] AS source, count(*) AS copies
FROM candidates
WHERE sensor_id IS NOT NULL AND metric_name IS NOT NULL AND ingestion_timestamp IS NOT NULL AND isfinite(metric_value)
GROUP BY ALL

SELECT sensor_id, metric_name, ingestion_timestamp, count(*) AS copies,
       count(DISTINCT [metric_value]) AS distinct_values,
       min(load_timestamp) AS first_loaded, max(load_timestamp) AS last_loaded
FROM staged_readings
WHERE sensor_id IS NOT NULL AND metric_name IS NOT NULL AND ingestion_timestamp IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

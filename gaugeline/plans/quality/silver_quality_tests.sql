SELECT *, failures = 0 AS passed
FROM (
    SELECT unnest(['not_null_sensor_id', 'not_null_metric_name', 'not_null_metric_value',
                   'not_null_ingestion_timestamp', 'accepted_values_metric_name']) AS check_name,
           count(*) AS rows_checked,
           unnest([count(*) - count(sensor_id), count(*) - count(metric_name), count(*) - count(metric_value),
                   count(*) - count(ingestion_timestamp),
                   count(*) FILTER (metric_name NOT IN ('TEMPERATURE', 'PRESSURE', 'VIBRATION', 'POWER CONSUMPTION'))
           ]) AS failures
    FROM silver_readings
)

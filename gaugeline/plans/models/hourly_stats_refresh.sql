SELECT sensor_id, metric_name, date_trunc('hour', ingestion_timestamp) AS observation_hour,
       avg(metric_value) FILTER (isfinite(metric_value)) AS avg_reading,
       max(metric_value) FILTER (isfinite(metric_value)) AS max_reading,
       min(metric_value) FILTER (isfinite(metric_value)) AS min_reading,
       count(*) AS reading_count, count(DISTINCT load_timestamp::DATE) AS load_count,
       max(load_timestamp::DATE) AS last_load_date
FROM clean_staged_readings
WHERE ingestion_timestamp IS NOT NULL
GROUP BY ALL

SELECT metric_name AS raw_name, count(*) AS reading_count, count(DISTINCT sensor_id) AS sensor_count,
       min(create_time) AS first_seen, clean_name,
       clean_name IN ('TEMPERATURE', 'PRESSURE', 'VIBRATION', 'POWER CONSUMPTION') AS accepted
FROM decoded_messages
WHERE reason IS NULL AND sensor_id IS NOT NULL AND metric_name IS NOT NULL
GROUP BY metric_name, clean_name

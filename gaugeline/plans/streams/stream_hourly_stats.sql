SELECT sensor_id, date_trunc('hour', reading_time) AS obs_hour, avg(metric_value) AS avg_value,
       max(metric_value) AS max_value, count(*) AS reading_count
FROM decoded_messages
WHERE reason IS NULL AND create_time <= obs_hour + INTERVAL 2 HOUR
GROUP BY ALL

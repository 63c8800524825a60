SELECT sensor_id, date_trunc('hour', ingestion_ts) AS obs_hour, avg(metric_value) AS avg_vibration,
       max(metric_value) AS max_vibration, count(*) AS reading_count
FROM status_readings
GROUP BY ALL

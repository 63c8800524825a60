WITH readings AS (SELECT DISTINCT * FROM silver_readings)
SELECT hot.partition_id, hot.message_offset, hot.sensor_id, hot.ingestion_timestamp, hot.metric_value AS temperature,
       count(*) AS vibration_count, max(shaking.metric_value) AS peak_vibration
FROM readings hot
JOIN readings shaking
    ON shaking.sensor_id = hot.sensor_id
   AND shaking.ingestion_timestamp
       BETWEEN hot.ingestion_timestamp - INTERVAL 5 MINUTE AND hot.ingestion_timestamp + INTERVAL 5 MINUTE
WHERE hot.metric_name = 'TEMPERATURE' AND hot.metric_value > 80
  AND shaking.metric_name = 'VIBRATION' AND shaking.metric_value > 5
GROUP BY ALL

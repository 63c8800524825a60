SELECT ingestion_timestamp::DATE AS reading_date, metric_name,
       row_number() OVER (
           PARTITION BY reading_date, metric_name ORDER BY count(*) DESC, max(metric_value) DESC, sensor_id
       )::INTEGER AS sensor_rank,
       sensor_id, count(*) AS critical_count, max(metric_value) AS peak_value
FROM (SELECT DISTINCT * FROM silver_readings)
WHERE metric_name IS NOT NULL AND ingestion_timestamp IS NOT NULL AND metric_value > 90
GROUP BY reading_date, metric_name, sensor_id
QUALIFY sensor_rank <= 10

SELECT ['day_metric', 'day', 'metric', 'total'][grouping(reading_date, metric_name) + 1] AS grain,
       reading_date, metric_name, count(*) AS reading_count, count(DISTINCT sensor_id) AS sensor_count,
       count(*) FILTER (metric_value > 90) AS critical_count,
       count(DISTINCT sensor_id) FILTER (metric_value > 90) AS critical_sensors, max(metric_value) AS peak_value
FROM (SELECT *, ingestion_timestamp::DATE AS reading_date FROM silver_readings)
GROUP BY CUBE (reading_date, metric_name)

WITH readings AS (
    SELECT sensor_id, unnest(['TEMPERATURE', 'VIBRATION', 'PRESSURE']) AS metric_name,
           unnest([temperature, vibration, pressure]) AS measure,
           CASE WHEN regexp_full_match(reading_time, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
                THEN date_trunc('hour', try_cast(reading_time AS TIMESTAMP)) END AS observation_hour
    FROM batch_conversion
)
SELECT sensor_id, metric_name, observation_hour, avg(measure) AS avg_reading, max(measure) AS max_reading,
       min(measure) AS min_reading, count(*) AS reading_count,
       CASE WHEN metric_name = 'TEMPERATURE' AND max_reading > 80 THEN 'CRITICAL'
            WHEN metric_name = 'VIBRATION' AND max_reading > 5 THEN 'MAINTENANCE_REQUIRED'
            ELSE 'NORMAL' END AS health_status
FROM readings
WHERE sensor_id IS NOT NULL AND measure IS NOT NULL
GROUP BY sensor_id, metric_name, observation_hour

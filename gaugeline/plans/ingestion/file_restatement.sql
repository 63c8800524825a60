WITH versions AS (
    SELECT *, processed_at = min(processed_at) OVER same_name AS was_there,
           processed_at = max(processed_at) OVER same_name AS is_there
    FROM wide_readings
    WINDOW same_name AS (PARTITION BY file_name)
), readings AS (
    SELECT sensor_id, was_there, is_there, unnest(['TEMPERATURE', 'VIBRATION', 'PRESSURE']) AS metric_name,
           unnest([temperature, vibration, pressure]) AS measure,
           CASE WHEN regexp_full_match(reading_time, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
                THEN date_trunc('hour', try_cast(reading_time AS TIMESTAMP)) END AS observation_hour
    FROM versions
), flagged AS (
    -- Both warnings sort before NORMAL, so a group's least flag is that of its peak.
    SELECT *, CASE WHEN metric_name = 'TEMPERATURE' AND measure > 80 THEN 'CRITICAL'
                   WHEN metric_name = 'VIBRATION' AND measure > 5 THEN 'MAINTENANCE_REQUIRED' ELSE 'NORMAL' END AS flag
    FROM readings
    WHERE sensor_id IS NOT NULL AND isfinite(measure) AND (was_there OR is_there)
)
SELECT sensor_id, metric_name, observation_hour, avg(measure) FILTER (is_there) AS avg_reading,
       max(measure) FILTER (is_there) AS max_reading, min(measure) FILTER (is_there) AS min_reading,
       count(*) FILTER (is_there) AS reading_count, min(flag) FILTER (is_there) AS health_status,
       count(*) FILTER (was_there) AS old_count, min(flag) FILTER (was_there) AS old_status
FROM flagged
GROUP BY sensor_id, metric_name, observation_hour

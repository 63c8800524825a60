-- The staged readings that name a sensor, with clean metric names.
SELECT * REPLACE (upper(regexp_replace(metric_name, ' \(.*\)', '', 'g')) AS metric_name)
FROM staged_readings
WHERE sensor_id IS NOT NULL

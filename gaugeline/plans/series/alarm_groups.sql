WITH RECURSIVE alarms AS (
    SELECT DISTINCT sensor_id, ingestion_timestamp FROM staged_readings WHERE metric_value > 90 AND isfinite(metric_value)
), links AS (
    SELECT a.sensor_id, b.sensor_id AS other
    FROM alarms a
    JOIN alarms b ON a.ingestion_timestamp = b.ingestion_timestamp AND a.sensor_id <> b.sensor_id
    GROUP BY ALL
    HAVING count(*) >= 2
), reached (sensor_id, origin) AS (
    SELECT sensor_id, sensor_id FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (sensor_id) WHERE origin < other
)
SELECT sensor_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached
GROUP BY sensor_id

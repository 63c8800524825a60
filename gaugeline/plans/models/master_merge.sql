WITH mark AS (SELECT max(last_updated_at) FROM sensor_master),
updates AS (
    SELECT DISTINCT ON (sensor_id) sensor_id, metric_name, metric_value, last_updated_at
    FROM bronze_readings
    WHERE (FROM mark) IS NULL OR last_updated_at > (FROM mark)
    ORDER BY last_updated_at DESC NULLS FIRST, partition_id DESC, message_offset DESC
)
SELECT * FROM updates
UNION ALL BY NAME
SELECT * FROM sensor_master ANTI JOIN updates USING (sensor_id)

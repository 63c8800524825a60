-- The master after each daily batch, from the master after the batch before.
WITH RECURSIVE readings AS MATERIALIZED (
    SELECT sensor_id, metric_name, metric_value, reading_time AS last_updated_at, create_time::DATE AS batch_date,
           partition_id, message_offset, dense_rank() OVER (ORDER BY create_time::DATE) AS batch
    FROM decoded_messages
    WHERE reason IS NULL
), states AS (
    (
        SELECT DISTINCT ON (sensor_id) * FROM readings WHERE batch = 1
        ORDER BY last_updated_at DESC NULLS FIRST, partition_id DESC, message_offset DESC
    )
    UNION ALL
    (
        SELECT DISTINCT ON (sensor_id, if(sensor_id IS NULL, batch_date, NULL)) *
        FROM (
            SELECT * REPLACE (batch + 1 AS batch) FROM states WHERE batch < (SELECT max(batch) FROM readings)
            UNION ALL
            SELECT readings.*
            FROM readings
            JOIN (SELECT max(batch) + 1 AS batch, max(last_updated_at) AS mark FROM states) USING (batch)
            WHERE mark IS NULL OR last_updated_at > mark
        )
        ORDER BY batch_date DESC, last_updated_at DESC NULLS FIRST, partition_id DESC, message_offset DESC
    )
)
SELECT sensor_id, metric_name, metric_value, last_updated_at, batch_date
FROM states
WHERE batch = (SELECT max(batch) FROM readings)

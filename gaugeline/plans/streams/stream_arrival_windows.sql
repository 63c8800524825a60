WITH checks AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-15', INTERVAL 30 MINUTE)) AS as_of, *
    FROM (SELECT DISTINCT partition_id FROM sensor_messages)
)
SELECT as_of, c.partition_id, count(create_time) AS recent_records, count(create_time) > 0 AS healthy
FROM checks c
LEFT JOIN sensor_messages m
    ON m.partition_id = c.partition_id AND create_time > as_of - INTERVAL 1 HOUR AND create_time <= as_of
GROUP BY ALL

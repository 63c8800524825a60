SELECT as_of, count(create_time) AS recent_records, count(create_time) > 0 AS healthy
FROM (VALUES (TIMESTAMP '2024-03-15 00:00:00'), (TIMESTAMP '2024-03-15 01:00:00')) AS checks (as_of)
LEFT JOIN sensor_messages ON create_time > as_of - INTERVAL 1 HOUR
GROUP BY as_of

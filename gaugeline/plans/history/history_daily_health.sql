WITH in_force AS (
    SELECT DISTINCT ON (sensor_id, as_of) as_of, metric_value
    FROM generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-03-15', INTERVAL 1 DAY) AS days (as_of)
    JOIN sensor_history ON valid_from <= as_of AND coalesce(valid_to > as_of, true)
    WHERE sensor_id IS NOT NULL
    ORDER BY valid_from DESC, metric_value DESC NULLS LAST
)
SELECT as_of,
       CASE WHEN metric_value > 90 THEN 'CRITICAL' WHEN metric_value > 75 THEN 'WARNING' ELSE 'HEALTHY' END
           AS health_status,
       count(*) AS sensor_count
FROM in_force
GROUP BY ALL

SELECT *, abs(source_count - target_count) AS difference, source_count = target_count AS consistent
FROM (
    SELECT (SELECT count(*) FROM staged_readings) AS source_count, (SELECT count(*) FROM sensor_master) AS target_count
)

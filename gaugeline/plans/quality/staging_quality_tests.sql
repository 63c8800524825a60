SELECT check_name, rows_checked, failures, failures = 0 AS passed
FROM (
    SELECT count(*) AS rows_checked,
           count(*) - count(sensor_id) AS not_null_sensor_id,
           count(*) - count(metric_name) AS not_null_metric_name,
           count(*) - count(metric_value) AS not_null_metric_value,
           count(*) - count(ingestion_timestamp) AS not_null_ingestion_timestamp,
           count(metric_value) - count(*) FILTER (metric_value > -999 AND metric_value < 9999) AS in_range_metric_value,
           count(*) FILTER (ingestion_timestamp > load_timestamp) AS ingestion_timestamp_not_after_load_timestamp
    FROM staged_readings
) UNPIVOT (failures FOR check_name IN (COLUMNS(* EXCLUDE rows_checked)))

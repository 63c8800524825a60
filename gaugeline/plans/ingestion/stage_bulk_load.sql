SELECT fields[1] AS sensor_id, fields[2] AS metric_name, numbers[3] AS metric_value, times[4] AS ingestion_timestamp,
       file_name AS metadata_filename
FROM delivered_lines
ANTI JOIN stage_load_errors USING (file_name)
WHERE kind = 'stage'

SELECT sensor_id, metric_name, metric_value, taken_at AS ingestion_timestamp, file_name AS metadata_filename
FROM (
    SELECT *, unnest(['TEMPERATURE', 'VIBRATION', 'PRESSURE']) AS metric_name,
           unnest([temperature, vibration, pressure]) AS metric_value
    FROM newest_wide_rows
)
WHERE metric_value IS NOT NULL

WITH files AS (
    SELECT file_name AS csv_name, file_name[:-5] || '.parquet' AS parquet_name,
           count(DISTINCT arrived_at::DATE) AS conversions, (max(arrived_at)::DATE + 1)::TIMESTAMP AS last_run
    FROM batch_files
    WHERE file_name GLOB 'sensor_batch_*.csv'
    GROUP BY file_name
), stored AS (
    SELECT file_name AS parquet_name, count(*) AS row_count, count(DISTINCT sensor_id) AS sensors
    FROM batch_conversion
    GROUP BY file_name
)
SELECT parquet_name AS file_name, conversions, last_run AS processed_at,
       (SELECT count(*) FROM batch_quarantine AS bad WHERE bad.file_name = csv_name) AS bad_lines,
       coalesce(row_count, 0) AS raw_rows, raw_rows AS curated_rows, raw_rows AS archived_rows,
       coalesce(sensors, 0) AS sensor_count
FROM files
LEFT JOIN stored USING (parquet_name)

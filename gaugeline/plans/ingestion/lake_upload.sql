SELECT unnest(['raw', 'curated']) AS zone, file_name, processed_at, count(*) AS row_count,
       count(DISTINCT sensor_id) AS sensor_count, max(temperature) FILTER (isfinite(temperature)) AS max_temperature
FROM newest_wide_rows
WHERE file_name GLOB '*.parquet'
GROUP BY file_name, processed_at

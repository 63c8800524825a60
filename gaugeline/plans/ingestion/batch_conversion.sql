SELECT file_name[:-5] || '.parquet' AS file_name, fields[1] AS sensor_id, numbers[2] AS temperature,
       numbers[3] AS vibration, numbers[4] AS pressure, fields[5] AS reading_time,
       TIMESTAMP '2024-03-15' AS processed_at
FROM delivered_lines
WHERE kind = 'batch' AND file_name GLOB 'sensor_batch_*.csv'
  AND len(fields) = 5 AND list_count(fields[2:4]) = list_count(numbers[2:4])

WITH first_chance AS (
    SELECT DISTINCT ON (file_name) file_name, content, file_name GLOB 'sensor_batch_*.csv' AS wanted,
           list_min([run FOR run IN ['2024-03-01', '2024-03-07', '2024-03-14']::TIMESTAMP[] IF run > arrived_at])
               AS next_run
    FROM batch_files
    ORDER BY next_run NULLS LAST, arrived_at DESC
)
SELECT file_name, CASE WHEN NOT wanted THEN 'ignored' WHEN next_run IS NULL THEN 'waiting' ELSE 'archived' END AS state,
       CASE WHEN state = 'archived' THEN next_run END AS taken_at,
       CASE WHEN state = 'archived' THEN len([1 FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> '']) END
           AS line_count
FROM first_chance

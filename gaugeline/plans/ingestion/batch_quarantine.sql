SELECT file_name, line_number,
       CASE WHEN len(fields) IS DISTINCT FROM 5 THEN 'bad_shape'
            WHEN list_count(fields[2:4]) > list_count(numbers[2:4]) THEN 'bad_value' END AS reason,
       line_text
FROM delivered_lines
WHERE kind = 'batch' AND file_name GLOB 'sensor_batch_*.csv' AND reason IS NOT NULL

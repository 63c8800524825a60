SELECT file_name, line_number,
       CASE WHEN len(fields) IS DISTINCT FROM 4 THEN 'bad_shape'
            WHEN fields[3] IS NOT NULL AND numbers[3] IS NULL THEN 'bad_value'
            WHEN fields[4] IS NOT NULL AND times[4] IS NULL THEN 'bad_time' END AS reason,
       line_text
FROM delivered_lines
WHERE kind = 'stage' AND reason IS NOT NULL

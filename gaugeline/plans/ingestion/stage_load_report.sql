WITH loaded AS (
    SELECT metadata_filename AS file_name, count(*) AS row_count FROM stage_bulk_load GROUP BY ALL
), faults AS (
    SELECT file_name, count(*) AS fault_count, min(line_number) AS first_bad_line,
           arg_min(reason, line_number) AS first_reason
    FROM stage_load_errors
    GROUP BY ALL
)
SELECT file_name, TIMESTAMP '2024-03-15' AS load_timestamp,
       CASE WHEN fault_count > 0 THEN 'rejected' WHEN row_count > 0 THEN 'loaded' ELSE 'empty' END AS outcome,
       coalesce(row_count, 0) AS rows_loaded, coalesce(fault_count, 0) AS bad_lines, first_bad_line, first_reason
FROM (SELECT DISTINCT file_name FROM stage_files)
LEFT JOIN loaded USING (file_name)
LEFT JOIN faults USING (file_name)

WITH unwrapped AS (
    SELECT DISTINCT *, body ->> '$.metric_value' AS value_text,
           trim(regexp_replace(value_text, '^\[([^,]*)\]$', '\1'), E' \t\r\n') AS bare
    FROM decoded_messages
    WHERE reason IN ('bad_value', 'bad_time') AND sensor_id IS NOT NULL
), mended AS (
    SELECT *, CASE WHEN regexp_full_match(bare, '-?\d+,\d+') AND length(split_part(bare, ',', 2)) <> 3
                     OR regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   THEN try_cast(replace(bare, ',', '.') AS DOUBLE) END AS number,
           reading_time IS NULL AND (body ->> '$.ingestion_timestamp') IS NOT NULL AS time_estimated
    FROM unwrapped
)
SELECT partition_id, message_offset, sensor_id, clean_name AS metric_name, number AS metric_value,
       CASE WHEN time_estimated THEN create_time ELSE reading_time END AS ingestion_timestamp,
       reason = 'bad_value' AS value_repaired, time_estimated
FROM mended
WHERE value_text IS NULL OR isfinite(number)

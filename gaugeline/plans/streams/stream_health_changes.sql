WITH accepted AS (
    SELECT *, CASE WHEN metric_value > 90 THEN 'CRITICAL' WHEN metric_value > 75 THEN 'WARNING' ELSE 'HEALTHY' END AS flag
    FROM decoded_messages
    WHERE reason IS NULL AND sensor_id IS NOT NULL AND clean_name IS NOT NULL
      AND metric_value IS NOT NULL AND reading_time IS NOT NULL
    QUALIFY reading_time > coalesce(max(reading_time) OVER (
        PARTITION BY sensor_id, clean_name ORDER BY create_time, partition_id, message_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), '-infinity')
)
SELECT sensor_id, clean_name AS metric_name, reading_time AS changed_at,
       lag(flag, 1, 'HEALTHY') OVER (PARTITION BY sensor_id, clean_name ORDER BY reading_time) AS old_status,
       flag AS new_status, metric_value
FROM accepted
QUALIFY old_status <> new_status

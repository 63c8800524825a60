WITH judged AS (
    SELECT DISTINCT partition_id, message_offset, clean_name AS metric_name, upper(trim(status, ' ')) AS verdict,
           CASE WHEN metric_value > 90 THEN 'CRITICAL' WHEN metric_value > 75 THEN 'WARNING' ELSE 'HEALTHY' END
               AS health_flag
    FROM decoded_messages
    WHERE reason IS NULL AND metric_value IS NOT NULL
)
SELECT metric_name, health_flag, count(*) FILTER (verdict = 'OK') AS reported_ok,
       count(*) FILTER (verdict = 'WARNING') AS reported_warning,
       count(*) FILTER (verdict = 'CRITICAL') AS reported_critical,
       count(*) - reported_ok - reported_warning - reported_critical AS reported_other,
       count(*) FILTER (verdict = replace(health_flag, 'HEALTHY', 'OK'))
           / nullif(reported_ok + reported_warning + reported_critical, 0) AS agreement
FROM judged
GROUP BY metric_name, health_flag

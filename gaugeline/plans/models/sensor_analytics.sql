SELECT m.sensor_id, m.metric_name, m.metric_value AS current_value,
       CASE WHEN m.metric_value > 90 THEN 'CRITICAL' WHEN m.metric_value > 75 THEN 'WARNING' ELSE 'HEALTHY' END
           AS current_health_status,
       nullif(count(h.valid_from), 0) AS version_count,
       min(h.valid_from) AS first_seen, max(h.valid_from) AS last_change
FROM sensor_master m
LEFT JOIN sensor_history h USING (sensor_id)
GROUP BY ALL

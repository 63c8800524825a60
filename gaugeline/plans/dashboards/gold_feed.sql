SELECT row_number() OVER (ORDER BY last_updated_at DESC NULLS FIRST, sensor_id)::INTEGER AS feed_rank,
       sensor_id, metric_name, metric_value, last_updated_at AS ts,
       CASE WHEN metric_value > 90 THEN 'CRITICAL' WHEN metric_value > 75 THEN 'WARNING' ELSE 'HEALTHY' END AS status
FROM sensor_master
QUALIFY feed_rank <= 500

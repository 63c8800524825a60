SELECT count(*) FILTER (status = 'CRITICAL') AS critical_count,
       coalesce(avg(metric_value) FILTER (metric_name ILIKE '%vibration%' AND isfinite(metric_value)), 0)
           AS avg_vibration,
       count(DISTINCT sensor_id) AS active_sensors
FROM gold_feed

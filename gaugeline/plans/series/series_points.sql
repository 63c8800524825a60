-- The greatest finite value v of each series at each time t, with its position n and its neighbours.
SELECT sensor_id, metric_name, ingestion_timestamp AS t, max(metric_value) AS v, row_number() OVER in_order AS n,
       lag(t) OVER in_order AS previous_t, lag(v) OVER in_order AS previous_v,
       lead(t) OVER in_order AS next_t, lead(v) OVER in_order AS next_v
FROM staged_readings
WHERE sensor_id IS NOT NULL AND metric_name IS NOT NULL AND ingestion_timestamp IS NOT NULL AND isfinite(metric_value)
GROUP BY sensor_id, metric_name, ingestion_timestamp
WINDOW in_order AS (PARTITION BY sensor_id, metric_name ORDER BY ingestion_timestamp)

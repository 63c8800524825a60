SELECT sensor_id, metric_name, t AS ingestion_timestamp, v AS metric_value,
       row_number() OVER (in_hour ORDER BY t) = 1 AS is_first,
       row_number() OVER (in_hour ORDER BY t DESC) = 1 AS is_last,
       row_number() OVER (in_hour ORDER BY v, t) = 1 AS is_min,
       row_number() OVER (in_hour ORDER BY v DESC, t) = 1 AS is_max
FROM series_points
WINDOW in_hour AS (PARTITION BY sensor_id, metric_name, date_trunc('hour', t))
QUALIFY is_first OR is_last OR is_min OR is_max

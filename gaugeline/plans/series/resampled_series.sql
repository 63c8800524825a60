SELECT sensor_id, metric_name, grid_time, t AS anchor_time, v AS held_value,
       CASE WHEN grid_time = t THEN v
            WHEN next_t <= t + INTERVAL 30 MINUTE
            THEN v + (next_v - v) * date_diff('microsecond', t, grid_time) / date_diff('microsecond', t, next_t)
       END AS interpolated_value
FROM (
    SELECT *, unnest(generate_series(date_trunc('hour', t), t + INTERVAL 30 MINUTE, INTERVAL 5 MINUTE)) AS grid_time
    FROM series_points
)
WHERE grid_time >= t AND coalesce(grid_time < next_t, true)

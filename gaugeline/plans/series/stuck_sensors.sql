SELECT sensor_id, metric_name, min(t) AS started_at, max(t) AS ended_at, v AS stuck_value, count(*) AS point_count,
       bool_or(next_t IS NULL) AS ongoing
FROM (SELECT *, n - row_number() OVER (PARTITION BY sensor_id, metric_name, v ORDER BY t) AS run FROM series_points)
GROUP BY sensor_id, metric_name, v, run
HAVING count(*) >= 5

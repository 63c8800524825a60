WITH critical AS (
    SELECT *,
           count(*) FILTER ((previous_v > 90 AND t <= previous_t + INTERVAL 30 MINUTE) IS NOT TRUE)
               OVER (PARTITION BY sensor_id, metric_name ORDER BY t) AS episode
    FROM series_points
    WHERE v > 90
)
SELECT sensor_id, metric_name, min(t) AS started_at, max(t) AS ended_at, count(*) AS point_count, max(v) AS peak_value,
       last(CASE WHEN next_v <= 90 AND next_t <= t + INTERVAL 30 MINUTE THEN next_t END ORDER BY t) AS cleared_at
FROM critical
GROUP BY sensor_id, metric_name, episode

WITH RECURSIVE passes AS (
    SELECT sensor_id, metric_name, count(*) AS point_count, list(v) AS kept, 0 AS rounds
    FROM series_points
    GROUP BY sensor_id, metric_name
    HAVING count(*) >= 10
    UNION ALL
    SELECT sensor_id, metric_name, point_count, [x FOR x IN kept IF abs(x - center) <= margin] AS remaining, rounds + 1
    FROM (SELECT *, list_avg(kept) AS center, 3 * list_stddev_samp(kept) * sqrt(1 + 1e-9) AS margin FROM passes)
    WHERE list_min(kept) < list_max(kept) AND len(remaining) < len(kept)
)
SELECT DISTINCT ON (sensor_id, metric_name)
       sensor_id, metric_name, point_count, len(kept) AS kept_count, list_avg(kept) AS center,
       center - 3 * list_stddev_samp(kept) AS lower_limit, center + 3 * list_stddev_samp(kept) AS upper_limit, rounds
FROM passes
ORDER BY rounds DESC

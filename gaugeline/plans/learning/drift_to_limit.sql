SELECT sensor_id, metric_name, count(*) AS point_count, regr_slope(v, age) AS slope_per_day,
       regr_intercept(v, age) AS level_now,
       CASE WHEN level_now > 90 THEN 0 WHEN slope_per_day > 0.001 THEN (90 - level_now) / slope_per_day END
           AS days_to_critical
FROM (SELECT *, date_diff('microsecond', TIMESTAMP '2024-03-15', t) / 86400e6 AS age FROM series_points)
WHERE t >= TIMESTAMP '2024-03-01' AND t < TIMESTAMP '2024-03-15'
GROUP BY sensor_id, metric_name
HAVING count(*) >= 10

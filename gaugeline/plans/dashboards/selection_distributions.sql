WITH shown AS (
    SELECT 'live' AS dashboard, metric_name, status, current_value AS v FROM live_sensor_panel
    UNION ALL SELECT 'gold', metric_name, status, metric_value FROM gold_asset_panel
), boxes AS (
    SELECT dashboard, metric_name, status, count(*) AS value_count, min(v) AS min_value,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median_value, quantile_cont(v, 0.75) AS q3,
           max(v) AS max_value, list(v) AS vs, 1.06 * stddev_samp(v) * pow(count(*), -0.2) AS bandwidth
    FROM shown
    WHERE isfinite(v)
    GROUP BY dashboard, metric_name, status
), stepped AS (
    SELECT *, [v FOR v IN vs IF v BETWEEN q1 - 1.5 * (q3 - q1) - 1e-6 AND q3 + 1.5 * (q3 - q1) + 1e-6] AS inliers,
           unnest(CASE WHEN dashboard = 'gold' AND min_value < max_value THEN range(50) ELSE [NULL] END)::INT AS step
    FROM boxes
), placed AS (
    SELECT *, min_value + (max_value - min_value) * step / 49 AS grid_value FROM stepped
)
SELECT dashboard, metric_name, status, step, value_count, min_value, q1, median_value, q3, max_value,
       list_min(inliers) AS lower_whisker, list_max(inliers) AS upper_whisker,
       value_count - len(inliers) AS outlier_count, grid_value,
       list_avg([exp(-pow((grid_value - v) / bandwidth, 2) / 2) FOR v IN vs]) / bandwidth / sqrt(2 * pi()) AS density
FROM placed

SELECT metric_name, status, count(*) AS value_count, min(metric_value) AS min_value,
       quantile_cont(metric_value, 0.25) AS q1, quantile_cont(metric_value, 0.5) AS median_value,
       quantile_cont(metric_value, 0.75) AS q3, max(metric_value) AS max_value
FROM gold_feed
WHERE isfinite(metric_value)
GROUP BY ALL

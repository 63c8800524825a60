SELECT metric_name, status, count(*) AS value_count, min(current_value) AS min_value,
       quantile_cont(current_value, 0.25) AS q1, quantile_cont(current_value, 0.5) AS median_value,
       quantile_cont(current_value, 0.75) AS q3, max(current_value) AS max_value
FROM live_feed
WHERE current_value IS NOT NULL
GROUP BY ALL

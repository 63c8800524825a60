SELECT sensor_id, metric_name, t AS ingestion_timestamp, v AS metric_value, count(*) OVER baseline AS baseline_count,
       avg(v) OVER baseline AS baseline_mean, stddev_samp(v) OVER baseline AS baseline_stddev,
       (v - baseline_mean) / baseline_stddev AS z_score
FROM series_points
WINDOW baseline AS (
    PARTITION BY sensor_id, metric_name ORDER BY t
    RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY baseline_count >= 5 AND min(v) OVER baseline < max(v) OVER baseline AND abs(z_score) > 3

SELECT sensor_id, metric_name, t AS ingestion_timestamp, v AS metric_value, smoothed_value,
       CASE WHEN round(smoothed_value, 6) > 90 THEN 'CRITICAL'
            WHEN round(smoothed_value, 6) > 75 THEN 'WARNING' ELSE 'HEALTHY' END AS smoothed_status
FROM (
    SELECT *,
           list_reduce(list(v) OVER (PARTITION BY sensor_id, metric_name ORDER BY t),
                       lambda so_far, latest: 0.2 * latest + 0.8 * so_far) AS smoothed_value
    FROM series_points
)

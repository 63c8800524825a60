WITH lags AS (
    SELECT DISTINCT partition_id, message_offset, sensor_id, reading_time,
           (epoch_us(create_time) - epoch_us(reading_time)) / 1e6 AS lag, lag > 365 * 86400 AS is_reset
    FROM decoded_messages
    WHERE reason IS NULL AND sensor_id IS NOT NULL AND reading_time IS NOT NULL
), compared AS (
    SELECT *, NOT is_reset AND floor(lag / 60) <= floor(min(lag) OVER (PARTITION BY sensor_id) / 60) + 1 AS agrees
    FROM lags
)
SELECT sensor_id, count(*) AS reading_count, count(*) FILTER (lag < 0) AS ahead_count,
       count(*) FILTER (is_reset) AS reset_count, min(lag) FILTER (NOT is_reset) AS least_lag_seconds,
       CASE WHEN least_lag_seconds < -60 THEN 'ahead' WHEN reset_count > 0 THEN 'reset'
            WHEN least_lag_seconds <= 60 THEN 'in_step'
            WHEN count(DISTINCT reading_time) FILTER (agrees)
                 >= greatest(3, count(DISTINCT reading_time) FILTER (NOT is_reset) / 2) THEN 'behind'
            ELSE 'unknown' END AS clock
FROM compared
GROUP BY sensor_id

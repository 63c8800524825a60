WITH spaced AS (
    SELECT *, epoch(cleared_at - started_at) AS to_clear,
           epoch(started_at - lag(started_at) OVER (PARTITION BY sensor_id, metric_name ORDER BY started_at)) AS apart
    FROM alarm_episodes
)
SELECT sensor_id, metric_name, count(*) AS episode_count, count(cleared_at) AS cleared_count,
       avg(apart) AS mean_seconds_between, avg(to_clear) AS mean_seconds_to_clear,
       max(to_clear) AS max_seconds_to_clear, max(started_at) AS last_started_at
FROM spaced
GROUP BY ALL

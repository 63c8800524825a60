WITH held AS (
    SELECT *, least(next_t, t + INTERVAL 30 MINUTE) AS until, unnest([t::DATE, t::DATE + 1]) AS reading_date
    FROM series_points
), pieces AS (
    SELECT *, date_diff('microsecond', greatest(t, reading_date), least(until, reading_date + 1)) / 1e6 AS span FROM held
)
SELECT sensor_id, metric_name, reading_date, sum(if(v <= 75, span, 0)) AS healthy_seconds,
       sum(if(v > 75 AND v <= 90, span, 0)) AS warning_seconds, sum(if(v > 90, span, 0)) AS critical_seconds,
       sum(v * span) / sum(span) AS weighted_mean
FROM pieces
WHERE span > 0
GROUP BY ALL

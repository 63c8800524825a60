WITH sent AS (
    SELECT *, create_time > lag(create_time) OVER in_order + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM sensor_messages WHERE message_key IS NOT NULL)
    WINDOW in_order AS (PARTITION BY message_key ORDER BY create_time)
)
SELECT message_key, min(create_time) AS started_at, max(create_time) AS ended_at, count(*) AS message_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY message_key ORDER BY create_time) AS burst FROM sent)
GROUP BY message_key, burst

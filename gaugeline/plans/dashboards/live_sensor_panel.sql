SELECT *, row_number() OVER (ORDER BY feed_rank) <= 20 AS in_table,
       CASE WHEN ts IS NOT NULL
            THEN row_number() OVER (PARTITION BY sensor_id, ts IS NULL ORDER BY ts, feed_rank DESC)::INTEGER
       END AS trend_position
FROM live_feed
WHERE sensor_id IN (SELECT sensor_id FROM live_feed WHERE status = 'CRITICAL')

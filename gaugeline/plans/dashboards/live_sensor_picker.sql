SELECT row_number() OVER (ORDER BY min(feed_rank))::INTEGER AS picker_position, sensor_id, count(*) AS feed_rows
FROM live_feed
GROUP BY sensor_id

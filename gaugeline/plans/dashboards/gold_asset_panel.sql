SELECT sensor_id, picker_position, feed_rank, metric_name, metric_value, ts, status,
       row_number() OVER (ORDER BY feed_rank) <= 10 AS in_table
FROM (SELECT *, row_number() OVER (ORDER BY sensor_id)::INTEGER AS picker_position FROM gold_feed)
WHERE sensor_id IN (SELECT sensor_id FROM sensor_history WHERE valid_to IS NULL)

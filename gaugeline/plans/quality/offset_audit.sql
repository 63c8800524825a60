WITH offsets AS (
    SELECT partition_id, message_offset, count(*) AS deliveries,
           coalesce(message_offset - lag(message_offset) OVER (PARTITION BY partition_id ORDER BY message_offset) - 1, 0)
               AS gap
    FROM sensor_messages
    GROUP BY partition_id, message_offset
)
SELECT partition_id, min(message_offset) AS first_offset, max(message_offset) AS last_offset,
       count(*) AS message_count, sum(deliveries - 1)::BIGINT AS redeliveries, count(*) FILTER (gap > 0) AS gap_count,
       sum(gap)::BIGINT AS missing_offsets, max(gap) AS largest_gap
FROM offsets
GROUP BY ALL

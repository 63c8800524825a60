SELECT partition_id, message_offset, create_time, reason, payload, count(*) AS deliveries
FROM decoded_messages
WHERE reason IS NOT NULL
GROUP BY ALL

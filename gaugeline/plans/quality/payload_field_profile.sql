WITH objects AS (
    SELECT DISTINCT partition_id, message_offset, create_time, body FROM decoded_messages WHERE body IS NOT NULL
), fields AS (
    SELECT create_time, unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind FROM objects
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS message_count, count(*) / (SELECT count(*) FROM objects) AS share,
       min(create_time) AS first_seen, max(create_time) AS last_seen
FROM fields
GROUP BY 1, 2

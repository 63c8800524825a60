WITH readings AS (
    SELECT DISTINCT partition_id, message_offset, sensor_id, reading_time,
           time_bucket(INTERVAL 30 MINUTE, create_time) AS slot_start
    FROM decoded_messages
    WHERE reason IS NULL AND sensor_id IS NOT NULL AND reading_time IS NOT NULL
), marked AS (
    SELECT *,
           max(reading_time) OVER (ORDER BY slot_start GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark,
           max(reading_time) OVER (
               PARTITION BY sensor_id ORDER BY slot_start GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS own_mark
    FROM readings
)
SELECT slot_start, mark, count(*) AS reading_count, count(*) FILTER (reading_time <= mark) AS dropped,
       count(*) FILTER (reading_time <= mark AND (own_mark IS NULL OR reading_time > own_mark)) AS missed_updates
FROM marked
GROUP BY ALL

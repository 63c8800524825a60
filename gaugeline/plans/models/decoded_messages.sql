-- Every message with its typed fields; reason is null for a readable one.
WITH objects AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM sensor_messages
), texts AS (
    SELECT *, body ->> '$.metric_value' AS value_text, body ->> '$.ingestion_timestamp' AS time_text
    FROM objects
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(value_text AS DOUBLE)) THEN try_cast(value_text AS DOUBLE) END AS metric_value,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
                THEN try_cast(time_text AS TIMESTAMP) END AS reading_time
    FROM texts
)
SELECT partition_id, message_offset, create_time, message_key, payload, body,
       body ->> '$.sensor_id' AS sensor_id, body ->> '$.metric_name' AS metric_name, body ->> '$.status' AS status,
       upper(regexp_replace(body ->> '$.metric_name', ' \(.*\)', '', 'g')) AS clean_name,
       metric_value, reading_time,
       CASE WHEN payload IS NULL THEN 'no_payload'
            WHEN body IS NULL THEN 'not_object'
            WHEN value_text IS NOT NULL AND metric_value IS NULL THEN 'bad_value'
            WHEN time_text IS NOT NULL AND reading_time IS NULL THEN 'bad_time' END AS reason
FROM typed

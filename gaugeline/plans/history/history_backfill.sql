-- Every sensor's state after every run; a change of state closes one version and may open the next.
WITH loads AS (
    SELECT *, load_timestamp::DATE + INTERVAL 1 DAY AS run FROM staged_readings
), source AS (
    SELECT DISTINCT ON (sensor_id, run) *, [metric_value] AS state
    FROM loads
    WHERE sensor_id IS NOT NULL
    ORDER BY ingestion_timestamp DESC NULLS FIRST, metric_value DESC NULLS LAST, metric_name DESC NULLS LAST
), grid AS (
    SELECT sensor_id, unnest((SELECT list(DISTINCT run) FROM loads)) AS run FROM (SELECT DISTINCT sensor_id FROM source)
), changes AS (
    SELECT * FROM grid LEFT JOIN source USING (sensor_id, run)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sensor_id ORDER BY run)
)
SELECT sensor_id, metric_name, metric_value, ingestion_timestamp, run AS valid_from,
       lead(run) OVER (PARTITION BY sensor_id ORDER BY run) AS valid_to
FROM changes
QUALIFY state IS NOT NULL

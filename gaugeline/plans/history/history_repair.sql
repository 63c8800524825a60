WITH kept AS (
    SELECT DISTINCT ON (sensor_id, valid_from) *
    FROM sensor_history
    WHERE sensor_id IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)
    ORDER BY metric_value DESC NULLS LAST, valid_to DESC NULLS FIRST, ingestion_timestamp DESC NULLS LAST,
             metric_name DESC NULLS LAST
), followed AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY sensor_id ORDER BY valid_from) AS next_from,
           next_from IS NOT NULL AND (valid_to IS NULL OR valid_to > next_from) AS shortened
    FROM kept
)
SELECT sensor_id, metric_name, metric_value, ingestion_timestamp, valid_from,
       CASE WHEN shortened THEN next_from ELSE valid_to END AS valid_to, shortened
FROM followed

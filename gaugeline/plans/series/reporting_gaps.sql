SELECT sensor_id, ingestion_timestamp AS silent_from,
       lead(ingestion_timestamp) OVER (PARTITION BY sensor_id ORDER BY ingestion_timestamp) AS resumed_at,
       date_diff('microsecond', silent_from, coalesce(resumed_at, TIMESTAMP '2024-03-15')) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT sensor_id, ingestion_timestamp FROM staged_readings)
WHERE sensor_id IS NOT NULL AND ingestion_timestamp < TIMESTAMP '2024-03-15'
QUALIFY gap_seconds > 3600

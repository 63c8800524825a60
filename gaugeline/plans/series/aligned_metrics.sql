WITH known AS (
    SELECT sensor_id, metric_name, ingestion_timestamp AS t, max(metric_value) AS v
    FROM clean_staged_readings
    WHERE ingestion_timestamp IS NOT NULL AND isfinite(metric_value)
    GROUP BY ALL
)
SELECT a.sensor_id, a.t AS ingestion_timestamp, a.v AS temperature,
       if(a.t <= b.t + INTERVAL 30 MINUTE, b.v, NULL) AS vibration,
       if(a.t <= b.t + INTERVAL 30 MINUTE, b.t, NULL) AS vibration_at,
       if(a.t <= c.t + INTERVAL 30 MINUTE, c.v, NULL) AS pressure,
       if(a.t <= c.t + INTERVAL 30 MINUTE, c.t, NULL) AS pressure_at
FROM (FROM known WHERE metric_name = 'TEMPERATURE') a
ASOF LEFT JOIN (FROM known WHERE metric_name = 'VIBRATION') b ON a.sensor_id = b.sensor_id AND a.t >= b.t
ASOF LEFT JOIN (FROM known WHERE metric_name = 'PRESSURE') c ON a.sensor_id = c.sensor_id AND a.t >= c.t

SELECT sensor_id, pair, count(*) AS row_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (
    SELECT sensor_id, unnest(['temperature_vibration', 'temperature_pressure', 'vibration_pressure']) AS pair,
           unnest([temperature, temperature, vibration]) AS x, unnest([vibration, pressure, pressure]) AS y
    FROM wide_readings
)
WHERE sensor_id IS NOT NULL AND isfinite(x) AND isfinite(y)
GROUP BY ALL
HAVING count(*) >= 3

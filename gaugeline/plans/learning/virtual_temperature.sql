WITH usable AS (
    SELECT * FROM wide_readings WHERE sensor_id IS NOT NULL AND isfinite(vibration) AND isfinite(pressure)
), means AS (
    SELECT sensor_id, avg(temperature) AS mean_t, avg(vibration) AS mean_v, avg(pressure) AS mean_p
    FROM usable
    WHERE isfinite(temperature)
    GROUP BY ALL
), slopes AS (
    SELECT nullif(sum(v * v) * sum(p * p) - sum(v * p) ^ 2, 0) AS determinant,
           (sum(t * v) * sum(p * p) - sum(t * p) * sum(v * p)) / determinant AS by_vibration,
           (sum(t * p) * sum(v * v) - sum(t * v) * sum(v * p)) / determinant AS by_pressure
    FROM (
        SELECT temperature - mean_t AS t, vibration - mean_v AS v, pressure - mean_p AS p
        FROM usable JOIN means USING (sensor_id)
        WHERE isfinite(temperature)
    )
)
SELECT DISTINCT sensor_id, reading_time, vibration, pressure,
       mean_t + (SELECT by_vibration FROM slopes) * (vibration - mean_v)
              + (SELECT by_pressure FROM slopes) * (pressure - mean_p) AS estimated_temperature
FROM usable
LEFT JOIN means USING (sensor_id)
WHERE isfinite(temperature) IS NOT TRUE

-- The residuals are made uncorrelated one after the other; the score is the sum of their squared z-scores.
WITH complete AS (
    SELECT DISTINCT sensor_id, reading_time, temperature, vibration, pressure
    FROM wide_readings
    WHERE sensor_id IS NOT NULL AND isfinite(temperature) AND isfinite(vibration) AND isfinite(pressure)
), residuals AS (
    SELECT *, temperature - avg(temperature) OVER own AS x, vibration - avg(vibration) OVER own AS y,
           pressure - avg(pressure) OVER own AS z
    FROM complete
    WINDOW own AS (PARTITION BY sensor_id)
), without_x AS (
    SELECT * REPLACE (y - x * regr_slope(y, x) OVER () AS y, z - x * regr_slope(z, x) OVER () AS z) FROM residuals
), without_y AS (
    SELECT * REPLACE (z - y * regr_slope(z, y) OVER () AS z) FROM without_x
)
SELECT * EXCLUDE (x, y, z),
       x * x / avg(x * x) OVER () + y * y / avg(y * y) OVER () + z * z / avg(z * z) OVER () AS anomaly_score,
       anomaly_score > 16.27 AS is_anomaly
FROM without_y

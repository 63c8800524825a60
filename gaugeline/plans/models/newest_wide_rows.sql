-- The rows of each batch file's latest conversion, with their time typed.
SELECT *,
       CASE WHEN regexp_full_match(reading_time, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
            THEN try_cast(reading_time AS TIMESTAMP) END AS taken_at
FROM wide_readings
QUALIFY processed_at = max(processed_at) OVER (PARTITION BY file_name)

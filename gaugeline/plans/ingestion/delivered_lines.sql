-- The data lines of each batch file's latest and each stage file's earliest delivery.
-- Fields are null if the quoting is broken; numbers and times hold what each field would be as such.
WITH files AS (
    SELECT 'batch' AS kind, file_name, arg_max(content, arrived_at) AS content FROM batch_files GROUP BY ALL
    UNION ALL SELECT 'stage', file_name, arg_min(content, arrived_at) FROM stage_files GROUP BY ALL
), lines AS (
    SELECT kind, file_name, unnest(texts) AS line_text, generate_subscripts(texts, 1) AS line_number
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS texts FROM files)
), parted AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               nullif(CASE WHEN part LIKE '"%' THEN replace(part[2:-2], '""', '"') ELSE part END, '')
               FOR part IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM lines
    WHERE line_number > 1 AND line_text <> ''
)
SELECT *,
       [CASE WHEN regexp_full_match(part, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(part AS DOUBLE))
             THEN try_cast(part AS DOUBLE) END FOR part IN fields] AS numbers,
       [CASE WHEN regexp_full_match(part, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
             THEN try_cast(part AS TIMESTAMP) END FOR part IN fields] AS times
FROM parted

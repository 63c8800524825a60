WITH versions AS (
    SELECT *, coalesce(valid_to <= valid_from, false) AS is_empty,
           max(coalesce(valid_to, 'infinity')) OVER (
               PARTITION BY sensor_id, is_empty ORDER BY valid_from, valid_to NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS reach
    FROM sensor_history
    WHERE sensor_id IS NOT NULL
)
SELECT sensor_id, count(*) AS version_count, count(*) - count(valid_to) AS open_versions,
       count(*) FILTER (is_empty) AS empty_versions,
       count(*) FILTER (NOT is_empty AND valid_from < reach) AS overlap_count,
       count(*) FILTER (NOT is_empty AND valid_from > reach) AS gap_count,
       overlap_count + empty_versions = 0 AS sound
FROM versions
GROUP BY sensor_id

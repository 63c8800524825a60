SELECT sensor_id, upper(regexp_replace(metric_name, ' \(.*\)', '', 'g')) AS metric_name, ingestion_timestamp,
       metric_value AS sent_value, nullif(regexp_extract(metric_name, '\(°?([^,() ]*)', 1), '') AS sent_unit,
       CASE WHEN metric_value IN (-999, 9999) THEN NULL
            WHEN lower(sent_unit) IN ('c', 'hpa', 'hz', 'mm/s', 'kw', '%') THEN metric_value
            ELSE CASE lower(sent_unit) WHEN 'f' THEN (metric_value - 32) / 1.8 WHEN 'k' THEN metric_value - 273.15
                      WHEN 'kpa' THEN metric_value * 10 WHEN 'bar' THEN metric_value * 1000
                      WHEN 'psi' THEN metric_value * 68.94757293168 WHEN 'w' THEN metric_value / 1000 END
       END AS standard_value,
       CASE WHEN lower(sent_unit) IN ('c', 'f', 'k') THEN 'C'
            WHEN lower(sent_unit) IN ('hpa', 'kpa', 'bar', 'psi') THEN 'hPa'
            WHEN lower(sent_unit) IN ('w', 'kw') THEN 'kW'
            WHEN lower(sent_unit) = 'hz' THEN 'Hz'
            WHEN lower(sent_unit) IN ('mm/s', '%') THEN lower(sent_unit) END AS standard_unit
FROM staged_readings

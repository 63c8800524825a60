SELECT * FROM (VALUES
    ('bronze_readings', 'view', 'stg_schema', (SELECT count(*) FROM bronze_readings)),
    ('document_sensors', 'table', 'stg_schema', 0),
    ('status_readings', 'view', 'rpt_schema', (SELECT count(*) FROM status_readings)),
    ('silver_readings', 'table', 'rpt_schema', (SELECT count(*) FROM silver_readings)),
    ('sensor_metric_summary', 'table', 'rpt_schema', (SELECT count(*) FROM sensor_metric_summary)),
    ('hourly_metric_stats', 'table', 'data_marts', (SELECT count(*) FROM hourly_metric_stats)),
    ('hourly_sensor_stats', 'table', 'rpt_schema', (SELECT count(*) FROM hourly_sensor_stats)),
    ('master_full_load', 'table', 'rpt_schema', (SELECT count(*) FROM master_full_load)),
    ('metric_health_summary', 'view', 'rpt_schema', (SELECT count(DISTINCT [metric_name]) FROM master_full_load)),
    ('sensor_analytics', 'view', 'rpt_schema', (SELECT count(*) FROM master_full_load))
) AS built (model, kind, schema_name, row_count)

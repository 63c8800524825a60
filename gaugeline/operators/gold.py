"""Gold layer: summary tables for reports and dashboards. All use partial aggregation before the shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping,
    lit,
    row_number,
)

from gaugeline.functions.folds import row_count
from gaugeline.functions.readings import (
    CRITICAL_THRESHOLD,
    all_not_null,
    health_flag_sql,
    maintenance_flag,
)
from gaugeline.functions.times import date_of, truncate_to_hour
from gaugeline.operators.bronze import deduplicate_messages
from gaugeline.operators.ordered import OrderedGroups
from gaugeline.schemas import READING
from gaugeline.storage.scratch import materialize

# These two models are published as catalog views, so they are written as SQL over named inputs.
METRIC_HEALTH_SUMMARY_VIEW = """
    SELECT metric_name, avg(metric_value) AS avg_value, count(*) AS total_readings,
           max(last_updated_at) AS last_reading_at
    FROM {master}
    GROUP BY metric_name
"""
SENSOR_ANALYTICS_VIEW = f"""
    SELECT sensor_id, metric_name, metric_value AS current_value,
           {health_flag_sql("metric_value")} AS current_health_status,
           version_count, first_seen, last_change
    FROM {{master}}
    LEFT JOIN (
        SELECT sensor_id, count(*) AS version_count, min(valid_from) AS first_seen, max(valid_from) AS last_change
        FROM {{history}}
        GROUP BY sensor_id
    ) USING (sensor_id)
"""


def metric_health_summary(master: DataFrame) -> DataFrame:
    """Return the mean current value, sensor count and latest update time per raw metric name."""
    return master.sparkSession.sql(METRIC_HEALTH_SUMMARY_VIEW, master=master)


def sensor_analytics(master: DataFrame, history: DataFrame) -> DataFrame:
    """Return each sensor's current value, health flag, version count and earliest and latest `valid_from`."""
    return master.sparkSession.sql(
        SENSOR_ANALYTICS_VIEW, master=master, history=history
    )


def sensor_metric_summary(silver: DataFrame) -> DataFrame:
    """Return the reading count, mean, peak and critical reading count per sensor and metric."""
    return silver.groupBy("sensor_id", col("metric_name").alias("metric_type")).agg(
        count("*").alias("total_readings"),
        avg("metric_value").alias("avg_reading_value"),
        F.max("metric_value").alias("peak_reading_value"),
        count_if(col("metric_value") > CRITICAL_THRESHOLD).alias("health_status_count"),
    )


def aggregate_hourly(silver: DataFrame) -> DataFrame:
    """Return the mean, max, min and count of readings per sensor, metric and hour."""
    return silver.groupBy(
        "sensor_id",
        "metric_name",
        truncate_to_hour("ingestion_timestamp").alias("observation_hour"),
    ).agg(
        avg("metric_value").alias("avg_reading"),
        F.max("metric_value").alias("max_reading"),
        F.min("metric_value").alias("min_reading"),
        count("*").alias("reading_count"),
    )


def aggregate_hourly_with_health(silver: DataFrame) -> DataFrame:
    """Return `aggregate_hourly` with a `health_status` column that flags excessive temperature or vibration."""
    return aggregate_hourly(silver).withColumn(
        "health_status", maintenance_flag("max_reading")
    )


def hourly_metric_stats(silver: DataFrame) -> DataFrame:
    """Return `aggregate_hourly` with both the legacy and the corrected maintenance flag.

    `health_status` matches mixed-case metric names, which never occur in silver, so it is always NORMAL. It is kept
    for compatibility with existing reports. Prefer `intended_status`, which matches the normalized names.
    """
    return aggregate_hourly(silver).withColumns(
        {
            "health_status": maintenance_flag(
                "max_reading", temperature="Temperature", vibration="Vibration"
            ),
            "intended_status": maintenance_flag("max_reading"),
        }
    )


def hourly_sensor_stats(status_readings: DataFrame) -> DataFrame:
    """Build the hourly fact table. Despite their names, the vibration columns cover all of a sensor's metrics."""
    return status_readings.groupBy(
        "sensor_id", truncate_to_hour("ingestion_ts").alias("obs_hour")
    ).agg(
        avg("metric_value").alias("avg_vibration"),
        F.max("metric_value").alias("max_vibration"),
        count("*").alias("reading_count"),
    )


def sensor_catalog(silver: DataFrame) -> DataFrame:
    """Return every sensor with its row number in `sensor_id` order. Large fleets are numbered in parallel blocks."""
    sensors = silver.groupBy("sensor_id").agg(
        count_distinct("metric_name").alias("metric_count"),
        F.min("ingestion_timestamp").alias("first_reading_at"),
        F.max("ingestion_timestamp").alias("last_reading_at"),
    )
    numbered = OrderedGroups.of(materialize(sensors), [], ["sensor_id"]).with_running(
        list_position=row_count()
    )
    return numbered.rows.select(
        "sensor_id",
        "list_position",
        "metric_count",
        "first_reading_at",
        "last_reading_at",
    )


def metric_rollup(silver: DataFrame) -> DataFrame:
    """Roll up reading, sensor and critical counts and peak values by day and metric, by day, by metric and overall.

    Readings are pre-aggregated to one row per sensor, day and metric before being expanded to the four grains.
    Every grouping set includes `sensor_id`, so exact sensor counts need no distinct aggregate.
    """
    date_col = "reading_date"
    metric_col = "metric_name"
    daily = silver.groupBy(
        date_of("ingestion_timestamp").alias(date_col), metric_col, "sensor_id"
    ).agg(
        count("*").alias("readings"),
        count_if(col("metric_value") > CRITICAL_THRESHOLD).alias("criticals"),
        F.max("metric_value").alias("peak"),
    )
    grains = lit(["day_metric", "day", "metric", "total"])
    grouping_sets = [
        ["sensor_id", *dims]
        for dims in ([date_col, metric_col], [date_col], [metric_col], [])
    ]
    per_sensor = daily.groupingSets(
        grouping_sets, "sensor_id", date_col, metric_col
    ).agg(
        get(grains, 2 * grouping(date_col) + grouping(metric_col)).alias("grain"),
        F.sum("readings").alias("readings"),
        F.sum("criticals").alias("criticals"),
        F.max("peak").alias("peak"),
    )
    empty_total = silver.sparkSession.sql(
        "SELECT 'total' AS grain, 0L AS readings, 0L AS criticals"
    )
    return (
        per_sensor.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grain", date_col, metric_col)
        .agg(
            F.sum("readings").alias("reading_count"),
            count("sensor_id").alias("sensor_count"),
            F.sum("criticals").alias("critical_count"),
            count_if(col("criticals") > 0).alias("critical_sensors"),
            F.max("peak").alias("peak_value"),
        )
    )


def worst_sensors_daily(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` sensors by critical reading count per day and metric. Tasks shuffle only their local top N."""
    critical = silver.filter(
        all_not_null(*READING.names) & (col("metric_value") > CRITICAL_THRESHOLD)
    )
    per_sensor = (
        deduplicate_messages(critical, *READING.names)
        .groupBy(
            date_of("ingestion_timestamp").alias("reading_date"),
            "metric_name",
            "sensor_id",
        )
        .agg(
            count("*").alias("critical_count"),
            F.max("metric_value").alias("peak_value"),
        )
    )
    rank_window = Window.partitionBy("reading_date", "metric_name").orderBy(
        desc("critical_count"), desc("peak_value"), "sensor_id"
    )
    return (
        per_sensor.withColumn("sensor_rank", row_number().over(rank_window))
        .filter(col("sensor_rank") <= top_n)
        .select(
            "reading_date",
            "metric_name",
            "sensor_rank",
            "sensor_id",
            "critical_count",
            "peak_value",
        )
    )

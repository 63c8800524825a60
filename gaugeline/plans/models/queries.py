"""Queries that build the bronze, silver and gold models from a data directory."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs.hourly_refresh import HourlyStatsTable
from gaugeline.jobs.warehouse import Warehouse
from gaugeline.operators import bronze, gold, master, silver, units
from gaugeline.plans.inputs import read_silver, read_typed
from gaugeline.sources.tables import read_table, build_table_sql
from gaugeline.storage.scratch import create_scratch_folder
from gaugeline.storage.table import Step, Table


def bronze_readings(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the sensor, metric, value and time of each parseable message. `strict` fails on an invalid value or time."""
    return bronze.bronze_readings(
        bronze.to_typed_messages(read_table(spark, data_dir, "sensor_messages"), strict)
    )


def status_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parseable messages with their device-reported status."""
    return bronze.status_readings(read_typed(spark, data_dir))


def silver_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver table from readings that have a sensor ID, with normalized metric names."""
    return (
        Table(spark, create_scratch_folder(spark, "silver"))
        .replace(read_silver(spark, data_dir))
        .read()
    )


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the latest version of each wide batch file to one row per measure."""
    return silver.wide_to_long(
        silver.filter_latest_versions(read_table(spark, data_dir, "wide_readings"))
    )


def unified_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stream, staging and wide batch readings into one deduplicated table, tagged by source."""
    staged_df = silver.clean_readings(read_table(spark, data_dir, "staged_readings"))
    unified_df = silver.merge_sources(
        read_silver(spark, data_dir), staged_df, wide_to_long(spark, data_dir)
    )
    return (
        Table(spark, create_scratch_folder(spark, "unified")).replace(unified_df).read()
    )


def standard_unit_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the staged readings to standard units, so that sensors reporting in psi and hPa can be compared."""
    return units.convert_to_standard_units(
        read_table(spark, data_dir, "staged_readings")
    )


def sensor_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reading count, mean, maximum and critical reading count per sensor and metric."""
    return gold.sensor_metric_summary(read_silver(spark, data_dir))


def hourly_metric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics per sensor and metric, with overheating and vibration flags."""
    return gold.hourly_metric_stats(read_silver(spark, data_dir))


def hourly_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, maximum and count of each sensor's readings per hour."""
    return gold.hourly_sensor_stats(status_readings(spark, data_dir))


def hourly_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly statistics incrementally from daily staging loads, updating past hours for late-arriving readings."""
    table = HourlyStatsTable(spark, create_scratch_folder(spark, "hourly-stats"))
    return table.refresh(read_table(spark, data_dir, "staged_readings")).read()


def master_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table from scratch with the latest reading for each sensor."""
    return master.get_latest_per_sensor(bronze_readings(spark, data_dir))


def master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert readings newer than the master table's high-water mark into a stored copy of that table."""
    master_table = Table(spark, create_scratch_folder(spark, "master")).replace(
        read_table(spark, data_dir, "sensor_master")
    )
    return master_table.replace(
        master.merge(master_table.read(), bronze_readings(spark, data_dir)),
        Step("merge"),
    ).read()


def metric_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean current value, sensor count and latest update time per metric in the master table."""
    return gold.metric_health_summary(read_table(spark, data_dir, "sensor_master"))


def sensor_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's current value and health flag, with a summary of its history."""
    history_df = read_table(spark, data_dir, "sensor_history")
    return gold.sensor_analytics(
        read_table(spark, data_dir, "sensor_master"), history_df
    )


def sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted list of distinct sensors in the stream."""
    return gold.sensor_catalog(read_silver(spark, data_dir))


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up readings by day and metric, with subtotals and a grand total."""
    return gold.metric_rollup(read_silver(spark, data_dir))


def worst_sensors_daily(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the sensors with the most critical readings per day and metric, for prioritizing maintenance."""
    return gold.worst_sensors_daily(read_silver(spark, data_dir), top_n)


def model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models into an empty warehouse and report their materializations, schemas and sizes."""
    warehouse = Warehouse(
        spark, create_scratch_folder(spark, "warehouse"), prefix=f"build_{uuid4().hex}_"
    )
    warehouse.build(
        build_table_sql(data_dir, "sensor_messages"),
        build_table_sql(data_dir, "sensor_history"),
        full_refresh=True,
    )
    return warehouse.report()

"""Queries that build, audit and read the SCD Type 2 sensor history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs.history import HistoryTable
from gaugeline.operators import history, point_in_time
from gaugeline.plans.inputs import read_silver
from gaugeline.plans.periods import HISTORY_START, RUN_TIME
from gaugeline.sources.tables import read_table
from gaugeline.storage.scratch import create_scratch_folder
from gaugeline.storage.table import Table


def history_snapshot(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Apply a snapshot of the staging table to a stored copy of the history."""
    history_table = HistoryTable(
        spark, create_scratch_folder(spark, "history")
    ).start_from(read_table(spark, data_dir, "sensor_history"))
    return history_table.snapshot(
        read_table(spark, data_dir, "staged_readings"), run_time
    ).read()


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from the daily staging loads into a table that later snapshots can update."""
    history_table = HistoryTable(spark, create_scratch_folder(spark, "history"))
    return history_table.backfill(read_table(spark, data_dir, "staged_readings")).read()


def history_daily_health(
    spark: SparkSession,
    data_dir: str,
    start_time: datetime = HISTORY_START,
    end_time: datetime = RUN_TIME,
) -> DataFrame:
    """Count the healthy, warning and critical sensors as of each midnight."""
    return point_in_time.count_daily_health_flags(
        read_table(spark, data_dir, "sensor_history"), start_time, end_time
    )


def readings_as_of_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stream reading to the version of its sensor that was valid at the reading's timestamp."""
    return point_in_time.join_history_as_of(
        read_silver(spark, data_dir), read_table(spark, data_dir, "sensor_history")
    )


def history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's open versions, overlaps, gaps and zero-length versions."""
    return history.check_integrity(read_table(spark, data_dir, "sensor_history"))


def history_repair(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Repair a stored copy of the history so that each sensor has at most one valid version at any time."""
    scratch_dir = create_scratch_folder(spark, "history-repair")
    history_table = HistoryTable(spark, scratch_dir / "history").start_from(
        read_table(spark, data_dir, "sensor_history")
    )
    return history_table.repair(Table(spark, scratch_dir / "quarantine"), run_time)

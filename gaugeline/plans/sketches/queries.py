"""Approximate aggregations over all messages in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import sketches
from gaugeline.plans.inputs import read_silver, read_typed
from gaugeline.sources.tables import read_table
from gaugeline.storage.scratch import create_scratch_folder
from gaugeline.storage.table import Table


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate value quantiles by metric and reported status."""
    return sketches.compute_value_quantiles(read_typed(spark, data_dir))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of the lag between event time and message time, for choosing a watermark delay."""
    return sketches.compute_arrival_lag(read_typed(spark, data_dir))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and metric, then estimate distinct sensors for each day and its trailing week."""
    daily_sketches_df = sketches.build_daily_sensor_sketches(
        read_silver(spark, data_dir)
    )
    return sketches.active_sensors(
        Table(spark, create_scratch_folder(spark, "sensor-sketches"))
        .replace(daily_sketches_df)
        .read()
    )


def approx_chatty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: devices that send at least 0.5% of a topic partition's messages."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "sensor_messages"))

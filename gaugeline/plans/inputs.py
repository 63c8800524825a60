"""Readers for the typed messages and silver readings, shared by most queries over the recorded topic."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import bronze, silver
from gaugeline.sources.tables import read_table


def read_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze.to_typed_messages(read_table(spark, data_dir, "sensor_messages"))


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_readings(read_typed(spark, data_dir))

"""Queries behind the live and gold dashboards.

A `selection` specifies the sensors selected on a dashboard. It is applied after the feed's row limit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from gaugeline.operators import bronze, dashboards, distributions
from gaugeline.operators.dashboards import Selection
from gaugeline.plans.inputs import read_typed
from gaugeline.sources.tables import read_table


def _selection_or_critical(selection: Selection) -> Selection:
    return (
        col("sensor_id").isNotNull() & (col("status") == "CRITICAL")
        if selection is None
        else selection
    )


def _selection_or_open_versions(
    spark: SparkSession, data_dir: str, selection: Selection
) -> Selection:
    return (
        read_table(spark, data_dir, "sensor_history").filter(isnull("valid_to"))
        if selection is None
        else selection
    )


def live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 latest raw readings with their reported status."""
    return dashboards.live_feed(bronze.status_readings(read_typed(spark, data_dir)))


def live_sensor_picker(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sensors selectable on the live dashboard, most recently seen first."""
    return dashboards.build_sensor_picker(live_feed(spark, data_dir))


def live_sensor_panel(
    spark: SparkSession, data_dir: str, selection: Selection = None
) -> DataFrame:
    """Build the live table and trend lines for the selected sensors, by default those CRITICAL in the feed."""
    return dashboards.build_live_panel(
        live_feed(spark, data_dir), _selection_or_critical(selection)
    )


def live_box_stats(
    spark: SparkSession, data_dir: str, selection: Selection = None
) -> DataFrame:
    """Compute box plot statistics for the live feed by metric and reported status."""
    return dashboards.compute_box_stats(
        dashboards.select_sensors(live_feed(spark, data_dir), selection),
        "current_value",
    )


def gold_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most recently updated sensors in the master table, with their health flag."""
    return dashboards.gold_feed(read_table(spark, data_dir, "sensor_master"))


def gold_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold feed's KPIs: critical alerts, mean plant vibration and active sensors."""
    return dashboards.compute_kpis(gold_feed(spark, data_dir))


def gold_asset_panel(
    spark: SparkSession, data_dir: str, selection: Selection = None
) -> DataFrame:
    """Build the gold picker, trend points and table for the selection, by default sensors with an open version."""
    return dashboards.build_asset_panel(
        gold_feed(spark, data_dir),
        _selection_or_open_versions(spark, data_dir, selection),
    )


def gold_box_stats(
    spark: SparkSession, data_dir: str, selection: Selection = None
) -> DataFrame:
    """Compute box plot statistics for the gold feed by metric and health flag."""
    return dashboards.compute_box_stats(
        dashboards.select_sensors(gold_feed(spark, data_dir), selection), "metric_value"
    )


def selection_distributions(
    spark: SparkSession,
    data_dir: str,
    live_selection: Selection = None,
    gold_selection: Selection = None,
) -> DataFrame:
    """Compute box-and-whisker plots for the sensors in each dashboard's panel, plus violin plots for the gold panel."""
    selections = _selection_or_critical(live_selection), _selection_or_open_versions(
        spark, data_dir, gold_selection
    )
    return dashboards.selection_distributions(
        live_feed(spark, data_dir), gold_feed(spark, data_dir), *selections
    )


def violin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves over all values in the master table, by metric and health flag."""
    return distributions.compute_violin_density(
        read_table(spark, data_dir, "sensor_master")
    )


def plot_point_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 200
) -> DataFrame:
    """Return a sample of staged readings, stratified by metric and health flag, to plot as points."""
    return distributions.stratified_sample(
        read_table(spark, data_dir, "staged_readings"), per_stratum
    )

"""Queries for the live and gold dashboards.

A feed is a top-N query, computed per partition and then merged in a single task. All other functions here take a
feed as input, so their unpartitioned windows, exact percentiles and broadcasts process at most N rows.
"""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    asc,
    asc_nulls_last,
    avg,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    desc_nulls_first,
    exp,
    explode_outer,
    greatest,
    lit,
    percentile,
    row_number,
    size,
    stddev,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gaugeline.functions.readings import health_flag, is_finite
from gaugeline.schemas import MESSAGE_ID_COLUMNS

# Number of rows that each dashboard fetches, and number that it displays in its table.
LIVE_FEED_ROWS, LIVE_TABLE_ROWS = 200, 20
GOLD_FEED_ROWS, GOLD_TABLE_ROWS = 500, 10
# Maximum whisker length as a multiple of the interquartile range (IQR), and a tolerance for rounding error.
WHISKER_REACH, WHISKER_SLACK = 1.5, 1e-6
VIOLIN_STEPS = 50

# A dashboard's sensor filter: a collection of IDs, a DataFrame with a `sensor_id` column, a predicate that at least
# one of a sensor's feed rows must satisfy, or None for all sensors.
Selection = Collection[str] | DataFrame | Column | None


def _latest_first_order() -> list[Column]:
    return [desc_nulls_first("ingestion_ts"), *map(desc, MESSAGE_ID_COLUMNS)]


def get_latest_readings(
    status_readings: DataFrame, limit: int = LIVE_FEED_ROWS
) -> DataFrame:
    """Return the latest readings by device timestamp. Null timestamps sort first."""
    return status_readings.orderBy(*_latest_first_order()).limit(limit)


def live_feed(status_readings: DataFrame, limit: int = LIVE_FEED_ROWS) -> DataFrame:
    """Return the latest raw readings with their rank and device-reported status."""
    return get_latest_readings(status_readings, limit).select(
        row_number().over(Window.orderBy(*_latest_first_order())).alias("feed_rank"),
        "sensor_id",
        "metric_name",
        col("metric_value").alias("current_value"),
        "status",
        col("ingestion_ts").alias("ts"),
    )


def gold_feed(master: DataFrame, limit: int = GOLD_FEED_ROWS) -> DataFrame:
    """Return the most recently updated sensors with their rank and health flag. Null timestamps sort first."""
    sort_order = [desc_nulls_first("last_updated_at"), asc("sensor_id")]
    latest = master.orderBy(*sort_order).limit(limit)
    return latest.select(
        row_number().over(Window.orderBy(*sort_order)).alias("feed_rank"),
        "sensor_id",
        "metric_name",
        "metric_value",
        col("last_updated_at").alias("ts"),
        health_flag().alias("status"),
    )


def select_sensors(feed: DataFrame, selection: Selection) -> DataFrame:
    """Filter the feed to the selected sensors."""
    if selection is None:
        return feed
    if isinstance(selection, Column):
        flagged = feed.withColumn(
            "_selected", bool_or(selection).over(Window.partitionBy("sensor_id"))
        )
        return flagged.filter("_selected").drop("_selected")
    if isinstance(selection, DataFrame):
        # The selection may be very large, so filter it with a broadcast semi join to avoid shuffling all of it.
        selected_ids = (
            selection.select("sensor_id")
            .join(broadcast(feed), "sensor_id", "left_semi")
            .distinct()
        )
        return feed.join(broadcast(selected_ids), "sensor_id", "left_semi").select(
            *feed.columns
        )
    return feed.filter(col("sensor_id").isin(list(selection)))


def _with_in_table_flag(feed: DataFrame, table_rows: int) -> DataFrame:
    return feed.withColumn(
        "in_table", row_number().over(Window.orderBy("feed_rank")) <= table_rows
    )


def build_live_panel(
    feed: DataFrame, selection: Selection = None, table_rows: int = LIVE_TABLE_ROWS
) -> DataFrame:
    """Filter the live feed to the selection, adding an `in_table` flag and each row's position on its trend line."""
    trend_window = Window.partitionBy("sensor_id").orderBy(
        asc_nulls_last("ts"), desc("feed_rank")
    )
    selected = _with_in_table_flag(select_sensors(feed, selection), table_rows)
    return selected.withColumn(
        "trend_position", when(col("ts").isNotNull(), row_number().over(trend_window))
    )


def build_asset_panel(
    feed: DataFrame, selection: Selection = None, table_rows: int = GOLD_TABLE_ROWS
) -> DataFrame:
    """Filter the gold feed to the selection, adding an `in_table` flag and each asset's sorted picker position."""
    ranked = feed.withColumn(
        "picker_position", dense_rank().over(Window.orderBy("sensor_id"))
    )
    return _with_in_table_flag(select_sensors(ranked, selection), table_rows).select(
        "sensor_id",
        "picker_position",
        "feed_rank",
        "metric_name",
        "metric_value",
        "ts",
        "status",
        "in_table",
    )


def build_sensor_picker(feed: DataFrame) -> DataFrame:
    """List the feed's sensors with their row counts, ranked by first appearance."""
    sensors = feed.groupBy("sensor_id").agg(
        F.min("feed_rank").alias("first_rank"), count("*").alias("feed_rows")
    )
    position = row_number().over(Window.orderBy("first_rank"))
    return sensors.select(position.alias("picker_position"), "sensor_id", "feed_rows")


def compute_box_stats(
    feed: DataFrame, value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the min, max and linearly interpolated quartiles of the feed's finite values, by metric and status."""
    quartiles = percentile(value_col, [0.25, 0.5, 0.75])
    return (
        feed.filter(is_finite(value_col))
        .groupBy("metric_name", "status")
        .agg(
            count("*").alias("value_count"),
            F.min(value_col).alias("min_value"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(["q1", "median_value", "q3"])
            ),
            F.max(value_col).alias("max_value"),
            *extra_aggs,
        )
    )


def build_distribution_plots(
    feed: DataFrame, value_col: str, violin_steps: int = 0
) -> DataFrame:
    """Extend `compute_box_stats` with whiskers and outlier counts, with one row per `step` for groups with a violin.

    A violin plot requires at least two distinct values. It is a Gaussian kernel density estimate with Silverman's
    bandwidth, evaluated at evenly spaced points from the minimum to the maximum.
    """
    value_count = col("value_count")
    min_value = col("min_value")
    max_value = col("max_value")
    box_stats = compute_box_stats(
        feed,
        value_col,
        collect_list(value_col).alias("values"),
        stddev(value_col).alias("deviation"),
    )
    max_whisker_length = WHISKER_REACH * (col("q3") - col("q1")) + WHISKER_SLACK
    inliers = F.filter(
        "values", lambda x: greatest(col("q1") - x, x - col("q3")) <= max_whisker_length
    )
    bandwidth = 1.06 * col("deviation") * F.pow(value_count, -0.2)
    fraction = col("step") / max(violin_steps - 1, 1)

    def add_kernel(acc: Column, x: Column) -> Column:
        return acc + exp(-F.pow(try_divide(col("grid_value") - x, bandwidth), 2) / 2)

    density = try_divide(
        aggregate("values", lit(0.0), add_kernel),
        value_count * bandwidth * math.sqrt(2 * math.pi),
    )
    steps = when(
        min_value < max_value, lit(list(range(violin_steps))).cast("array<int>")
    )
    return (
        box_stats.select(
            "metric_name",
            "status",
            explode_outer(steps).alias("step"),
            *box_stats.columns[2:],
        )
        .withColumns(
            {"lower_whisker": array_min(inliers), "upper_whisker": array_max(inliers)}
        )
        .withColumns(
            {
                "outlier_count": value_count - size(inliers),
                "grid_value": min_value * (1 - fraction) + max_value * fraction,
            }
        )
        .withColumn("density", density)
        .drop("values", "deviation")
    )


def selection_distributions(
    live: DataFrame,
    gold: DataFrame,
    live_selection: Selection = None,
    gold_selection: Selection = None,
) -> DataFrame:
    """Union the distribution plots of both feeds for their selected sensors (default: all). Only gold has violins."""
    box_plots = build_distribution_plots(
        select_sensors(live, live_selection), "current_value"
    )
    violin_plots = build_distribution_plots(
        select_sensors(gold, gold_selection), "metric_value", VIOLIN_STEPS
    )
    return box_plots.select(lit("live").alias("dashboard"), "*").union(
        violin_plots.select(lit("gold"), "*")
    )


def compute_kpis(feed: DataFrame) -> DataFrame:
    """Compute the gold feed's KPIs: critical sensor count, mean vibration (0 if none) and active sensor count."""
    is_vibration = col("metric_name").ilike("%vibration%") & is_finite("metric_value")
    return feed.agg(
        count_if(col("status") == "CRITICAL").alias("critical_count"),
        zeroifnull(avg(when(is_vibration, col("metric_value")))).alias("avg_vibration"),
        # Wrap the ID in a struct so that null counts as one more sensor, matching its entry in the picker.
        count_distinct(struct("sensor_id")).alias("active_sensors"),
    )

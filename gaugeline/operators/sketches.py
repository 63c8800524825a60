"""Approximate statistics over all readings, using bounded-size sketches that each task builds before the shuffle."""

import math
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from gaugeline.functions.readings import all_not_null
from gaugeline.functions.times import HOUR, date_of, seconds_between
from gaugeline.operators.bronze import deduplicate_messages
from gaugeline.storage.scratch import materialize

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2**14 registers make a sketch of about 16 kB with a standard error of 0.8%.
SENSOR_SKETCH_LG_K = 14


def _build_quantile_columns(
    column: str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Build one named column per quantile, all computed from the same sketch."""
    quantiles = percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def compute_value_quantiles(typed_messages: DataFrame) -> DataFrame:
    """Compute the count, min, max and approximate quantiles of the values per raw metric name and reported status."""
    return (
        typed_messages.where(col("metric_value").isNotNull())
        .groupBy("metric_name", "status")
        .agg(
            count("*").alias("value_count"),
            F.min("metric_value").alias("min_value"),
            *_build_quantile_columns(
                "metric_value",
                {"q1": 0.25, "median_value": 0.5, "q3": 0.75, "p99": 0.99},
            ),
            F.max("metric_value").alias("max_value"),
        )
    )


def compute_arrival_lag(typed_messages: DataFrame) -> DataFrame:
    """Summarize the lag between a reading's timestamp and its message's `create_time`, per arrival date."""
    lags = typed_messages.where(col("ingestion_timestamp").isNotNull()).withColumns(
        {
            "arrival_date": date_of("create_time"),
            "lag": seconds_between("ingestion_timestamp", "create_time"),
        }
    )
    return (
        deduplicate_messages(lags, "arrival_date", "lag")
        .groupBy("arrival_date")
        .agg(
            count("*").alias("reading_count"),
            count_if(col("lag") < 0).alias("ahead_count"),
            count_if(col("lag") > HOUR.total_seconds()).alias("over_hour_count"),
            *_build_quantile_columns(
                "lag", {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
            ),
        )
    )


def build_daily_sensor_sketches(silver: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the distinct sensor IDs per day and metric."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("sensor_id"), SENSOR_SKETCH_LG_K)
    valid = silver.where(all_not_null("metric_name", "ingestion_timestamp"))
    reading_date = date_of("ingestion_timestamp").alias("reading_date")
    return valid.groupBy(reading_date, "metric_name").agg(sketch.alias("sketch"))


def active_sensors(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct sensors per day and over a trailing window of `days`, using only the daily sketches."""
    day_offset = col("age")
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(
            date_add("reading_date", day_offset).alias("reading_date"), "metric_name"
        )
        .agg(
            F.max(when(day_offset == 0, hll_sketch_estimate("sketch"))).alias(
                "sensors_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("sensors_week"),
        )
        .where(col("sensors_day").isNotNull())
        .withColumn("sensors_week", greatest("sensors_day", "sensors_week"))
    )


def find_heavy_hitters(
    messages: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find the keys that make up at least `min_share` of a topic partition, counted to within `max_error` of its rows.

    Each task keeps a Misra-Gries summary of 2/`max_error` counters per topic partition, so the shuffle size does not
    grow with the number of sensors. A summary can only undercount, by less than `max_error`/2 of the rows it
    processed, and the same bound holds for the merged summaries.
    """
    keys = ["partition_id", "message_key"]
    max_counters = math.ceil(2 / max_error)

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key_counts = partition_counts = None
        for batch in batches:
            key_counts = (
                pd.concat([key_counts, batch.value_counts(keys, sort=False)])
                .groupby(level=keys)
                .sum()
            )
            partition_counts = (
                pd.concat([partition_counts, batch.value_counts("partition_id")])
                .groupby(level=0)
                .sum()
            )
            overflow_counts = key_counts.where(
                key_counts.groupby(level=0).rank(method="first", ascending=False)
                > max_counters,
                0,
            )
            key_counts -= overflow_counts.groupby(level=0).transform("max")
            key_counts = key_counts[key_counts > 0]
        if partition_counts is not None:
            yield key_counts.reset_index(name="rows")
            yield partition_counts.reset_index(name="rows").assign(message_key=None)

    keyed_messages = messages.where(col("message_key").isNotNull()).select(*keys)
    summaries = keyed_messages.mapInPandas(
        summarize, "partition_id long, message_key string, rows long"
    )
    counts = materialize(
        summaries.groupBy(*keys).agg(F.sum("rows").alias("estimated_rows"))
    )
    # A row with a null key holds the exact row count of its topic partition.
    is_total = col("message_key").isNull()
    totals = counts.where(is_total).select(
        "partition_id", col("estimated_rows").alias("partition_rows")
    )
    is_frequent = col("estimated_rows") >= (min_share - max_error / 2) * col(
        "partition_rows"
    )
    return counts.where(~is_total).join(totals, "partition_id").where(is_frequent)

"""Declarative data quality tests and post-load checks. They only report, and never fail a job or drop rows."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from gaugeline.functions.readings import (
    ACCEPTED_METRICS,
    SENSOR_FAULT_VALUES,
    all_not_null,
)
from gaugeline.functions.times import HOUR, timestamp_literal
from gaugeline.operators.joins import get_max_row_per_key
from gaugeline.operators.silver import READING_KEYS
from gaugeline.schemas import READING


class Check(NamedTuple):
    name: str
    fails: Column


def not_null(column: str) -> Check:
    return Check(f"not_null_{column}", col(column).isNull())


def accepted_values(column: str, values: Sequence[str]) -> Check:
    """Check that the column contains only `values`. Nulls pass; use `not_null` to catch them."""
    return Check(f"accepted_values_{column}", ~col(column).isin(*values))


def in_range(column: str, lower_bound: float, upper_bound: float) -> Check:
    """Check that the column lies between two exclusive bounds. Null passes and NaN fails."""
    return Check(
        f"in_range_{column}",
        (col(column) <= lower_bound) | (col(column) >= upper_bound),
    )


def not_after(column: str, limit_column: str) -> Check:
    return Check(f"{column}_not_after_{limit_column}", col(column) > col(limit_column))


def get_staging_checks() -> list[Check]:
    return [
        *map(not_null, READING.names),
        in_range("metric_value", *SENSOR_FAULT_VALUES),
        not_after("ingestion_timestamp", "load_timestamp"),
    ]


def get_silver_checks() -> list[Check]:
    return [
        *map(not_null, READING.names),
        accepted_values("metric_name", ACCEPTED_METRICS),
    ]


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run all checks in a single pass and return one row per check with its failure count."""
    results = (
        struct(
            lit(check.name).alias("check_name"),
            count("*").alias("rows_checked"),
            count_if(check.fails).alias("failures"),
        )
        for check in checks
    )
    report = df.agg(array(*results).alias("results")).select(inline("results"))
    return report.withColumn("passed", col("failures") == 0)


def find_duplicate_readings(
    staged: DataFrame, keys: Sequence[str] = READING_KEYS
) -> DataFrame:
    """Test uniqueness: return the keys loaded more than once, with their number of distinct values."""
    return (
        staged.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            count("*").alias("copies"),
            (
                count_distinct("metric_value")
                + F.max(isnull("metric_value").cast("int"))
            ).alias("distinct_values"),
            F.min("load_timestamp").alias("first_loaded"),
            F.max("load_timestamp").alias("last_loaded"),
        )
        .filter(col("copies") > 1)
    )


def reconcile_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return a single row comparing the source and target row counts."""
    tagged = source.select(lit(True).alias("in_source")).union(
        target.select(lit(False))
    )
    counts = tagged.agg(
        count_if("in_source").alias("source_count"),
        count_if(~col("in_source")).alias("target_count"),
    )
    difference = F.abs(col("source_count") - col("target_count"))
    return counts.withColumns({"difference": difference, "consistent": difference == 0})


def reconcile_master(staged: DataFrame, master: DataFrame) -> DataFrame:
    """Compare each sensor's latest staged reading with its master row."""
    valid = staged.filter(
        all_not_null("sensor_id", "ingestion_timestamp")
    ).withColumnsRenamed(
        {"ingestion_timestamp": "staged_at", "metric_value": "staged_value"}
    )
    latest = get_max_row_per_key(
        valid,
        ["sensor_id"],
        ["staged_at", "staged_value"],
        ["staged_at", "staged_value"],
    )
    master_rows = master.selectExpr(
        "sensor_id",
        "last_updated_at AS master_at",
        "metric_value AS master_value",
        "true AS in_master",
    )
    staged_at = col("staged_at")
    master_at = col("master_at")
    outcome = (
        when(col("in_master").isNull(), "missing_in_master")
        .when(staged_at.isNull(), "missing_in_staging")
        .when(master_at.isNull() | (master_at < staged_at), "master_behind")
        .when(master_at > staged_at, "master_ahead")
        .when(~col("staged_value").eqNullSafe(col("master_value")), "value_differs")
        .otherwise("equal")
    )
    return latest.join(master_rows, "sensor_id", "full").select(
        "sensor_id",
        outcome.alias("outcome"),
        "staged_at",
        "staged_value",
        "master_at",
        "master_value",
    )


def count_recent_arrivals(
    messages: DataFrame, check_times: Sequence[datetime], lookback: timedelta = HOUR
) -> DataFrame:
    """For each check time, count the records created after that time minus `lookback`, with no upper bound.

    The time filter is pushed down to the scan. On the landing table, which is partitioned by `day`, older
    partitions are pruned as well.
    """
    create_time = col("create_time")
    results = (
        struct(
            timestamp_literal(as_of).alias("as_of"),
            count_if(create_time > timestamp_literal(as_of - lookback)).alias(
                "recent_records"
            ),
        )
        for as_of in check_times
    )
    cutoff = min(check_times) - lookback
    recent = messages.filter(create_time > timestamp_literal(cutoff))
    if "day" in messages.columns:
        recent = recent.filter(col("day") >= cutoff.date())
    report = recent.agg(array(*results).alias("results")).select(inline("results"))
    return report.withColumn("healthy", col("recent_records") > 0)

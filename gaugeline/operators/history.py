"""SCD Type 2 sensor history: a version opens when a sensor's value changes and closes at the next change."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from gaugeline.functions.folds import greatest
from gaugeline.functions.times import (
    DAY,
    truncate_to_day,
    timestamp_literal,
    to_epoch_micros,
)
from gaugeline.operators.joins import get_max_row_per_key, build_join_condition
from gaugeline.operators.ordered import BoundedWindowColumns, OrderedGroups
from gaugeline.schemas import HISTORY, READING
from gaugeline.storage.scratch import materialize

# Sentinel end time for open versions, in epoch microseconds. Greater than any real timestamp.
END_OF_TIME = 2**63 - 1


def get_current_readings(staged: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest staged row per sensor. Null timestamps count as latest; ties go to the max value, then name."""
    timestamp = col("ingestion_timestamp")
    return get_max_row_per_key(
        staged.filter(col("sensor_id").isNotNull()),
        ["sensor_id", *per],
        [timestamp.isNull(), timestamp, "metric_value", "metric_name"],
        ["metric_name", "metric_value", "ingestion_timestamp"],
    )


def snapshot(
    open_versions: DataFrame, staged: DataFrame, run_time: datetime
) -> DataFrame:
    """Apply one snapshot run, returning the input versions (closed or still open) and the newly opened ones.

    A version closes if its sensor is missing from staging or its value has changed. Closed versions are immutable,
    so they are not an input. The join key is sensor and value, which reduces skew from sensors with many versions.
    The current readings are materialized first so that Spark has size statistics for both joins.
    """
    run_ts = timestamp_literal(run_time)
    current = materialize(get_current_readings(staged)).alias("current")
    versions = open_versions.alias("open")
    join_condition = build_join_condition(
        "open", "current", ["sensor_id", "metric_value"]
    )
    existing_versions = versions.join(current, join_condition, "left").select(
        *(f"open.{name}" for name in (*READING.names, "valid_from")),
        when(isnull("current.sensor_id"), run_ts).alias("valid_to"),
    )
    new_versions = current.join(
        versions.select("sensor_id", "metric_value").distinct(),
        join_condition,
        "left_anti",
    )
    return existing_versions.unionByName(
        new_versions.withColumn("valid_from", run_ts), allowMissingColumns=True
    )


def backfill(staged: DataFrame) -> DataFrame:
    """Rebuild the history that nightly snapshots would have produced, each reading only the rows loaded that day.

    The runs are not replayed sequentially. Staging is reduced to one row per sensor and run, so each subsequent
    window partition holds at most one row per calendar day.
    """
    loads = staged.withColumn("run", truncate_to_day("load_timestamp") + DAY)
    runs = (
        loads.select("run")
        .distinct()
        .withColumn("next_run", lead("run").over(Window.orderBy("run")))
    )
    nightly = get_current_readings(loads, per=["run"]).join(broadcast(runs), "run")

    sensor_window = Window.partitionBy("sensor_id").orderBy("run")
    in_previous_run = lag("next_run").over(sensor_window).eqNullSafe(col("run"))
    is_unchanged = in_previous_run & lag("metric_value").over(sensor_window).eqNullSafe(
        col("metric_value")
    )
    with_version_starts = nightly.withColumn(
        "opens_at", when(~is_unchanged, col("run"))
    )
    versions = (
        with_version_starts.withColumn(
            "valid_from", F.max("opens_at").over(sensor_window)
        )
        .groupBy("sensor_id", "valid_from")
        .agg(
            min_by(struct(*READING.names), "run").alias("reading"),
            max_by("next_run", "run").alias("valid_to"),
        )
    )
    return versions.select("reading.*", "valid_from", "valid_to")


def spans(history: DataFrame) -> DataFrame:
    """Return the versions with a non-null `sensor_id`, adding `start` and `end` in epoch microseconds."""
    return history.filter(col("sensor_id").isNotNull()).withColumns(
        {
            "start": to_epoch_micros("valid_from"),
            "end": coalesce(to_epoch_micros("valid_to"), lit(END_OF_TIME)),
        }
    )


def check_integrity(history: DataFrame) -> DataFrame:
    """Count, per sensor, the versions that are open, are empty, overlap an earlier version or follow a gap."""
    start = col("start")
    end = col("end")
    copies = col("copies")
    max_prior_end = col("reach")
    intervals = (
        spans(history)
        .groupBy("sensor_id", "start", "end")
        .agg(count("*").alias("copies"))
    )
    ordered = OrderedGroups.of(materialize(intervals), ["sensor_id"], ["start", "end"])
    with_prior_end = ordered.with_running(
        inclusive=False, reach=greatest(when(end > start, end))
    ).rows
    overlaps = when(
        end > start, when(start < max_prior_end, copies).otherwise(copies - 1)
    )
    return (
        with_prior_end.groupBy("sensor_id")
        .agg(
            F.sum(copies).alias("version_count"),
            zeroifnull(F.sum(when(end == END_OF_TIME, copies))).alias("open_versions"),
            zeroifnull(F.sum(when(end <= start, copies))).alias("empty_versions"),
            zeroifnull(F.sum(overlaps)).alias("overlap_count"),
            count_if((end > start) & (start > max_prior_end)).alias("gap_count"),
        )
        .withColumn("sound", (col("overlap_count") == 0) & (col("empty_versions") == 0))
    )


class RepairResult(NamedTuple):
    """The retained versions (`kept`), each with a `shortened` flag, and the rejected rows (`set_aside`).

    Rejected rows carry a `reason`. Identical ones are collapsed into a single row, with their count in `copies`.
    """

    kept: DataFrame
    set_aside: DataFrame


def repair(history: DataFrame) -> RepairResult:
    """Resolve overlaps so a sensor has at most one valid version at a time, without filling gaps or merging versions.

    Versions with a null sensor or an empty interval are rejected. Among versions with the same start, the greatest by
    value, end, reading time and name is kept. A version that overlaps the next is truncated at the next one's start.
    """
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    next_from = col("next_from")
    reason = when(isnull("sensor_id"), "no_sensor").when(
        valid_to <= valid_from, "no_length"
    )
    deduped = materialize(
        history.groupBy(*HISTORY.names).agg(count("*").alias("copies"))
    )
    order = ["start", "metric_value", "end", "ingestion_timestamp", "metric_name"]
    lead_cols = BoundedWindowColumns(
        lambda window: {"next_from": lead(valid_from).over(window)}, after=1
    )
    ranked = materialize(
        OrderedGroups.of(
            spans(deduped.filter(reason.isNull())), ["sensor_id"], order, lead_cols
        ).rows
    )

    is_kept = ~next_from.eqNullSafe(valid_from)
    end = least(valid_to, next_from)
    retained = ranked.filter(is_kept).withColumns(
        {"shortened": ~end.eqNullSafe(valid_to), "valid_to": end}
    )
    num_dupes = col("copies") - is_kept.cast("int")
    dupes = ranked.select(
        *HISTORY.names,
        num_dupes.alias("copies"),
        when(is_kept, "repeat").otherwise("outranked"),
    )
    rejected = (
        deduped.withColumn("reason", reason)
        .filter(reason.isNotNull())
        .union(dupes.filter(col("copies") > 0))
    )
    return RepairResult(retained.select(*HISTORY.names, "shortened"), rejected)

"""Time series operators: gap detection, constant runs, resampling, alignment and downsampling.

A series is one sensor's readings of one metric. It is deduplicated to one point per timestamp by keeping the
maximum finite value, so duplicate loads do not affect any result in this module.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from gaugeline.functions.folds import greatest
from gaugeline.functions.readings import (
    all_not_null,
    clean_metric_name,
    health_flag,
    is_finite,
)
from gaugeline.functions.times import (
    DAY,
    HALF_HOUR,
    HOUR,
    ceil_div,
    date_of,
    floor_div,
    from_epoch_micros,
    truncate_to_hour,
    timedelta_to_micros,
    truncate_to_day,
    seconds_between,
    time_bucket_index,
    timestamp_literal,
    to_epoch_micros,
)
from gaugeline.operators.ordered import (
    NO_WINDOW_COLUMNS,
    BoundedWindowColumns,
    OrderedGroups,
)

SERIES_KEYS = ("sensor_id", "metric_name")
TIME = "ingestion_timestamp"
VALUE = "metric_value"


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a sensor, metric, timestamp and finite value. All four filters are pushed down to the scan."""
    return readings.filter(all_not_null(*SERIES_KEYS, TIME) & is_finite(VALUE)).select(
        *SERIES_KEYS, TIME, VALUE
    )


def points(readings: DataFrame) -> DataFrame:
    return (
        filter_valid_readings(readings)
        .groupBy(*SERIES_KEYS, TIME)
        .agg(F.max(VALUE).alias(VALUE))
    )


def order_series_points(
    readings: DataFrame, window_columns: BoundedWindowColumns = NO_WINDOW_COLUMNS
) -> OrderedGroups:
    """Return each series' points in time order. Counting the unfiltered readings only reads the file footers."""
    return OrderedGroups.of(
        filter_valid_readings(readings),
        SERIES_KEYS,
        [TIME],
        window_columns,
        drop_repeats=True,
        at_most=readings.count(),
    )


def build_lag_lead_columns(
    previous: bool = False, following: bool = False
) -> BoundedWindowColumns:
    """Build the lag columns (`previous_time`, `previous_value`), lead columns (`next_time`, `next_value`), or both."""
    shift_fns = ({"previous": lag} if previous else {}) | (
        {"next": lead} if following else {}
    )
    return BoundedWindowColumns(
        lambda window: {
            f"{prefix}_{suffix}": shift_fn(column).over(window)
            for prefix, shift_fn in shift_fns.items()
            for suffix, column in (("time", TIME), ("value", VALUE))
        },
        before=int(previous),
        after=int(following),
    )


def reporting_gaps(
    readings: DataFrame, check_time: datetime, max_gap: timedelta = HOUR
) -> DataFrame:
    """Find each sensor's reporting gaps longer than `max_gap`. `resumed_at` is null if still open at `check_time`.

    Such a gap cannot fit inside a time bucket of length `max_gap`, so only each bucket's first and last timestamps
    are kept. This limits a sensor's window partition to one row per bucket, regardless of its data volume.
    """
    as_of = timestamp_literal(check_time)
    buckets = (
        readings.filter(col("sensor_id").isNotNull() & (col(TIME) < as_of))
        .groupBy("sensor_id", time_bucket_index(TIME, max_gap).alias("slot"))
        .agg(F.min(TIME).alias("first"), F.max(TIME).alias("silent_from"))
    )
    gaps = buckets.withColumn(
        "resumed_at",
        lead("first").over(Window.partitionBy("sensor_id").orderBy("slot")),
    )
    gap_end = coalesce("resumed_at", as_of)
    return gaps.filter(gap_end - col("silent_from") > max_gap).select(
        "sensor_id",
        "silent_from",
        "resumed_at",
        seconds_between("silent_from", gap_end).alias("gap_seconds"),
    )


def find_constant_runs(readings: DataFrame, min_points: int = 5) -> DataFrame:
    """Find runs of at least `min_points` consecutive points with exactly the same value."""
    time, value = col(TIME), col(VALUE)
    equals_previous = value.eqNullSafe(col("previous_value"))
    series = order_series_points(
        readings, build_lag_lead_columns(previous=True, following=True)
    )
    run_points = series.narrowed(
        equals_previous | (value == col("next_value")) | lit(min_points < 2)
    )
    return (
        run_points.with_running(started_at=greatest(when(~equals_previous, time)))
        .rows.groupBy(*SERIES_KEYS, "started_at")
        .agg(
            F.max(time).alias("ended_at"),
            F.max(value).alias("stuck_value"),
            count("*").alias("point_count"),
            bool_or(col("next_time").isNull()).alias("ongoing"),
        )
        .filter(col("point_count") >= min_points)
    )


def health_durations(
    readings: DataFrame, fill_limit: timedelta = HALF_HOUR
) -> DataFrame:
    """Compute the seconds spent under each health flag and the time-weighted mean, per series and day.

    Each value is forward-filled until the next point, for at most `fill_limit`. Intervals are split at midnight.
    """
    time = col(TIME)
    interval_end = col("until")
    day_start = col("midnight")
    seconds = col("seconds")
    candidate_days = array(
        *(truncate_to_day(time) + days * DAY for days in range(fill_limit // DAY + 2))
    )
    daily_intervals = (
        order_series_points(readings, build_lag_lead_columns(following=True))
        .rows.withColumn("until", least("next_time", time + fill_limit))
        .withColumn("midnight", explode(candidate_days))
        .filter(day_start < interval_end)
        .withColumn(
            "seconds",
            seconds_between(
                F.greatest(time, day_start), least(interval_end, day_start + DAY)
            ),
        )
    )
    return daily_intervals.groupBy(
        *SERIES_KEYS, date_of(day_start).alias("reading_date")
    ).agg(
        *(
            F.sum(when(health_flag() == flag, seconds).otherwise(0.0)).alias(
                f"{flag.lower()}_seconds"
            )
            for flag in ("HEALTHY", "WARNING", "CRITICAL")
        ),
        (F.sum(col(VALUE) * seconds) / F.sum(seconds)).alias("weighted_mean"),
    )


def resample(
    readings: DataFrame,
    step: timedelta = timedelta(minutes=5),
    fill_limit: timedelta = HALF_HOUR,
) -> DataFrame:
    """Resample each series onto a regular time grid, extending at most `fill_limit` past each point.

    `held_value` is forward-filled from the last point. `interpolated_value` is linearly interpolated between points,
    and is null between points more than `fill_limit` apart.
    """
    time_micros = col("at")
    next_micros = col("next_at")
    value = col(VALUE)
    step_micros = timedelta_to_micros(step)
    limit_micros = timedelta_to_micros(fill_limit)
    first_tick = ceil_div(time_micros, step_micros)
    last_tick = floor_div(
        least(next_micros - 1, time_micros + limit_micros), step_micros
    )
    grid = (
        order_series_points(readings, build_lag_lead_columns(following=True))
        .rows.withColumns(
            {"at": to_epoch_micros(TIME), "next_at": to_epoch_micros("next_time")}
        )
        .withColumn(
            "tick",
            explode(when(first_tick <= last_tick, sequence(first_tick, last_tick))),
        )
    )
    grid_micros = col("tick") * step_micros
    interpolated = value + (col("next_value") - value) * (
        (grid_micros - time_micros) / (next_micros - time_micros)
    )
    return grid.select(
        *SERIES_KEYS,
        from_epoch_micros(grid_micros).alias("grid_time"),
        col(TIME).alias("anchor_time"),
        value.alias("held_value"),
        when(grid_micros == time_micros, value)
        .when(next_micros - time_micros <= limit_micros, interpolated)
        .alias("interpolated_value"),
    )


def align_metrics(
    readings: DataFrame,
    base_metric: str = "temperature",
    other_metrics: Sequence[str] = ("vibration", "pressure"),
    tolerance: timedelta = HALF_HOUR,
) -> DataFrame:
    """As-of join each point of `base_metric` to the same sensor's latest point of each other metric."""
    time, metric = col(TIME), col("metric")
    # Sort the base metric last so that it also matches other metrics' points with the same timestamp.
    metrics = [*other_metrics, base_metric]
    metric_index = array_position(
        lit([name.upper() for name in metrics]), clean_metric_name()
    )
    selected = (
        filter_valid_readings(readings)
        .select("sensor_id", TIME, metric_index.alias("metric"), VALUE)
        .filter(metric > 0)
    )
    by_sensor = OrderedGroups.of(
        selected,
        ["sensor_id"],
        [TIME, "metric"],
        drop_repeats=True,
        at_most=readings.count(),
    )
    latest_aggs = {
        name: greatest(when(metric == index, struct(TIME, VALUE)))
        for index, name in enumerate(other_metrics, 1)
    }
    forward_filled = by_sensor.with_running(**latest_aggs).rows

    columns = ["sensor_id", TIME, col(VALUE).alias(base_metric)]
    for name in other_metrics:
        matched_point = when(time - col(name)[TIME] <= tolerance, col(name))
        columns += [
            matched_point[VALUE].alias(name),
            matched_point[TIME].alias(f"{name}_at"),
        ]
    return forward_filled.filter(metric == len(metrics)).select(*columns)


def downsample(readings: DataFrame) -> DataFrame:
    """Keep each series' first, last, minimum and maximum point per hour (M4 downsampling), enough for a line chart."""
    time, value = col(TIME), col(VALUE)
    sort_keys = {
        "is_first": lit(0),
        "is_last": -to_epoch_micros(time),
        "is_min": value,
        "is_max": -value,
    }
    point_aggs = {
        flag: F.min(struct(sort_key.alias("rank"), time, value))
        for flag, sort_key in sort_keys.items()
    }
    by_hour = points(readings).groupBy(*SERIES_KEYS, truncate_to_hour(time))
    extremes = by_hour.agg(
        *(point.dropFields("rank").alias(flag) for flag, point in point_aggs.items())
    )
    return extremes.select(
        *SERIES_KEYS, *sort_keys, inline(array_distinct(array(*sort_keys)))
    ).select(
        *SERIES_KEYS,
        TIME,
        VALUE,
        *((col(flag)[TIME] == time).alias(flag) for flag in sort_keys),
    )

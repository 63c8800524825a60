"""Outlier detection based on each series' own statistics, independent of the metric's unit."""

from datetime import timedelta
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    pandas_udf,
    size,
    sqrt,
    try_divide,
    zeroifnull,
)

from gaugeline.functions import folds
from gaugeline.functions.times import HOUR, timedelta_to_micros, to_epoch_micros
from gaugeline.operators.ordered import with_trailing_aggregates
from gaugeline.operators.series import (
    SERIES_KEYS,
    TIME,
    VALUE,
    order_series_points,
    filter_valid_readings,
)
from gaugeline.storage.scratch import materialize

CLIP_RESULT_SCHEMA = (
    "point_count long, kept_count long, center double, deviation double, rounds int"
)
# Relative tolerance for treating a point as on the limit. Well above the rounding error of any summation order.
LIMIT_TOLERANCE = 1e-9

Numbers = TypeVar("Numbers", np.ndarray, Column)


def find_rolling_outliers(
    readings: DataFrame,
    lookback: timedelta = HOUR,
    min_points: int = 5,
    sigmas: float = 3.0,
) -> DataFrame:
    """Return points more than `sigmas` standard deviations from their series' mean over the preceding `lookback`."""
    with_baseline = with_trailing_aggregates(
        filter_valid_readings(readings),
        SERIES_KEYS,
        at=to_epoch_micros(TIME),
        value=col(VALUE),
        width=timedelta_to_micros(lookback),
        folds={
            "baseline": folds.moments,
            "lowest": folds.least,
            "highest": folds.greatest,
        },
        drop_repeats=True,
    )
    count = col("baseline.n")
    mean = col("baseline.mean")
    stddev = sqrt(try_divide("baseline.m2", count - 1))
    scored = with_baseline.where(
        (count >= min_points) & (col("lowest") < col("highest"))
    ).select(
        *SERIES_KEYS,
        TIME,
        VALUE,
        count.alias("baseline_count"),
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        try_divide(col(VALUE) - mean, stddev).alias("z_score"),
    )
    return scored.where(F.abs("z_score") > sigmas)


def control_limits(
    readings: DataFrame, min_points: int = 10, sigmas: float = 3.0
) -> DataFrame:
    """Compute each series' control limits by sigma clipping at `sigmas` standard deviations until convergence.

    Each iteration offsets the remaining values by their minimum and tests them with `_exceeds_sigma_limit`. Size only
    determines where the sums run: in one task for a series that fits in a block, or distributed for a larger one.
    """
    series = order_series_points(readings)
    clipped = _sigma_clip_in_memory(series.small_groups(), min_points, sigmas)
    if series.is_split:
        clipped_large = _sigma_clip_distributed(series.large_groups().rows, sigmas)
        clipped = clipped.unionByName(
            clipped_large.where(col("point_count") >= min_points)
        )
    center = col("center")
    margin = sigmas * col("deviation")
    return clipped.select(
        *SERIES_KEYS,
        "point_count",
        "kept_count",
        "center",
        (center - margin).alias("lower_limit"),
        (center + margin).alias("upper_limit"),
        "rounds",
    )


def _exceeds_sigma_limit(
    offset: Numbers, mean: Numbers, variance: Numbers, sigmas: float
) -> Numbers:
    return (offset - mean) * (offset - mean) > variance * (
        sigmas * sigmas * (1 + LIMIT_TOLERANCE)
    )


def _sigma_clip(
    values: np.ndarray, sigmas: float
) -> tuple[int, int, float, float, int]:
    inliers, iterations = np.sort(values), 0
    while inliers[0] < inliers[-1]:
        offsets = inliers - inliers[0]
        mean = offsets.mean()
        variance = offsets.var(ddof=1)
        outlier_mask = _exceeds_sigma_limit(offsets, mean, variance, sigmas)
        if not outlier_mask.any():
            return (
                len(values),
                len(inliers),
                inliers[0] + mean,
                np.sqrt(variance),
                iterations,
            )
        inliers = inliers[~outlier_mask]
        iterations = iterations + 1
    return len(values), len(inliers), inliers[0], 0.0, iterations


def _sigma_clip_in_memory(
    series: GroupedData, min_points: int, sigmas: float
) -> DataFrame:
    @pandas_udf(CLIP_RESULT_SCHEMA)
    def clip_udf(samples: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(_sigma_clip(values, sigmas) for values in samples)

    collected = series.agg(collect_list(VALUE).alias("sample"))
    clipped = collected.where(size("sample") >= min_points).withColumn(
        "clipped", clip_udf("sample")
    )
    return clipped.select(*SERIES_KEYS, "clipped.*")


def _sigma_clip_distributed(series: DataFrame, sigmas: float) -> DataFrame:
    """Sigma-clip large series. Inliers always form a value range, so each iteration only narrows a series' two bounds.

    The bounds are safe to broadcast: only series that were split into blocks are passed in, and their count is capped.
    """
    value = col(VALUE)
    lowest = col("lowest")
    highest = col("highest")
    values = materialize(series.select(*SERIES_KEYS, VALUE))
    bounds = F.min(value).alias("lowest"), F.max(value).alias("highest")

    def filter_in_range(ranges: DataFrame) -> DataFrame:
        return values.join(broadcast(ranges), list(SERIES_KEYS)).where(
            value.between(lowest, highest)
        )

    def compute_stats(ranges: DataFrame) -> DataFrame:
        moments = avg(value - lowest).alias("mean"), zeroifnull(
            F.variance(value - lowest)
        ).alias("variance")
        return (
            filter_in_range(ranges)
            .groupBy(*ranges.columns)
            .agg(F.count("*").alias("kept_count"), *moments)
        )

    def is_outlier(point: Column) -> Column:
        return _exceeds_sigma_limit(
            point - lowest, col("mean"), col("variance"), sigmas
        )

    has_outliers = is_outlier(lowest) | is_outlier(highest)
    initial = values.groupBy(*SERIES_KEYS).agg(
        *bounds, F.count("*").alias("point_count"), lit(0).alias("rounds")
    )
    state = materialize(compute_stats(initial))
    while not (unconverged := state.where(has_outliers)).isEmpty():
        inliers = filter_in_range(unconverged).where(~is_outlier(value))
        narrowed = inliers.groupBy(
            *SERIES_KEYS, "point_count", (col("rounds") + 1).alias("rounds")
        ).agg(*bounds)
        state = materialize(
            state.where(~has_outliers).unionByName(compute_stats(narrowed))
        )
    stat_cols = (lowest + col("mean")).alias("center"), sqrt("variance").alias(
        "deviation"
    )
    return state.select(*SERIES_KEYS, "point_count", "kept_count", *stat_cols, "rounds")

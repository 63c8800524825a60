"""Change point detection by binary segmentation: split each series at sustained shifts in its mean."""

from collections.abc import Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline_outer,
    lit,
    nanvl,
    pandas_udf,
    sort_array,
    struct,
    var_pop,
    when,
)

from gaugeline.functions.folds import row_count, total
from gaugeline.operators.ordered import OrderedGroups
from gaugeline.operators.series import SERIES_KEYS, TIME, VALUE, filter_valid_readings
from gaugeline.storage.scratch import materialize

# A segment is identified by its series keys and the number of points before it.
SEGMENT_KEYS = (*SERIES_KEYS, "points_before")
RESULT_COLUMNS = (*SERIES_KEYS, "started_at", "ended_at", "point_count", "mean_value")
# Relative tolerance for treating gains as equal. It is well above the rounding error of any summation order.
GAIN_TOLERANCE = 1e-9

Numbers = TypeVar("Numbers", np.ndarray, Column)


def level_segments(
    readings: DataFrame, min_points: int = 10, min_gain: float = 0.2
) -> DataFrame:
    """Recursively split each series where the squared error drops most, while the relative gain reaches `min_gain`.

    Both sides of a split keep at least `min_points`, and ties go to the earliest split. Segments too large for one
    block are split across tasks, one recursion level at a time; smaller ones are finished in memory in a single task.
    Both paths subtract the segment's minimum from its values and use `_gain` and `_meets_gain_threshold`.
    """
    initial = filter_valid_readings(readings).withColumn(
        "points_before", lit(0).cast("long")
    )
    segments = OrderedGroups.of(
        initial, SEGMENT_KEYS, [TIME], drop_repeats=True, at_most=readings.count()
    )
    results = []
    while True:
        results.append(
            _segment_in_memory(segments.small_groups(), min_points, min_gain)
        )
        if not segments.is_split:
            return reduce(DataFrame.unionByName, results)
        large_segments = segments.large_groups().transform(materialize)
        best_splits = materialize(_find_best_splits(large_segments, min_points))
        should_split = coalesce(
            _meets_gain_threshold(col("best_gain"), min_gain), lit(False)
        )
        results.append(best_splits.where(~should_split).select(*RESULT_COLUMNS))
        start_offset = when(col(TIME) > col("cut_after"), col("left_count")).otherwise(
            0
        )
        rows_to_split = large_segments.rows.join(
            broadcast(best_splits.where(should_split)), list(SEGMENT_KEYS)
        )
        pending = rows_to_split.select(
            *SERIES_KEYS,
            TIME,
            VALUE,
            (col("points_before") + start_offset).alias("points_before"),
        )
        segments = OrderedGroups.of(pending, SEGMENT_KEYS, [TIME])


def _gain(
    deviation_sum: Numbers, left_count: Numbers, size: Numbers, variance: Numbers
) -> Numbers:
    """Return the fraction of squared error removed by splitting after the first `left_count` points.

    `deviation_sum` is the sum of those points' deviations from the segment mean.
    """
    return deviation_sum * deviation_sum / left_count / (size - left_count) / variance


def _meets_gain_threshold(gain: Numbers, threshold: Numbers | float) -> Numbers:
    return gain >= threshold * (1 - GAIN_TOLERANCE)


def _find_best_splits(segments: OrderedGroups, min_points: int) -> DataFrame:
    """Return each large segment's statistics and best split, if any. Large segments are few enough to broadcast."""
    offset = col(VALUE) - col("lowest")
    size = col("point_count")
    left_count = col("left_count")

    def broadcast_join(df: DataFrame, per_segment: DataFrame) -> DataFrame:
        return df.join(broadcast(per_segment), list(SEGMENT_KEYS))

    with_min = broadcast_join(
        segments.rows,
        segments.rows.groupBy(*SEGMENT_KEYS).agg(F.min(VALUE).alias("lowest")),
    )
    stats = with_min.groupBy(*SEGMENT_KEYS, "lowest").agg(
        F.min(TIME).alias("started_at"),
        F.max(TIME).alias("ended_at"),
        count("*").alias("point_count"),
        avg(offset).alias("mean"),
        var_pop(offset).alias("variance"),
    )
    stats = materialize(stats.withColumn("mean_value", col("lowest") + col("mean")))
    cumulative = segments.transform(lambda df: broadcast_join(df, stats)).with_running(
        left_count=row_count(), excess=total(offset - col("mean"))
    )
    gain = when(
        col("variance") > 0,
        nanvl(_gain(col("excess"), left_count, size, col("variance")), lit(0.0)),
    )
    eligible = cumulative.rows.where(
        (left_count >= min_points) & (size - left_count >= min_points)
    )
    candidates = materialize(
        eligible.select(*SEGMENT_KEYS, TIME, left_count, gain.alias("gain"))
    )
    with_best_gain = broadcast_join(
        candidates,
        candidates.groupBy(*SEGMENT_KEYS).agg(F.max("gain").alias("best_gain")),
    )
    best_splits = with_best_gain.where(
        _meets_gain_threshold(col("gain"), col("best_gain"))
    ).groupBy(*SEGMENT_KEYS, "best_gain")
    earliest_split = best_splits.agg(
        F.min(TIME).alias("cut_after"), F.min(left_count).alias("left_count")
    )
    return stats.join(earliest_split, list(SEGMENT_KEYS), "left")


def _segment_values(
    values: np.ndarray, min_points: int, min_gain: float
) -> Iterator[dict]:
    pending = [(0, len(values))]
    while pending:
        start, size = pending.pop()
        segment = values[start : start + size]
        offsets = segment - segment.min()
        if size >= 2 * min_points and (variance := offsets.var()) > 0:
            left_counts = np.arange(min_points, size - min_points + 1)
            gains = _gain(
                np.cumsum(offsets - offsets.mean())[left_counts - 1],
                left_counts,
                size,
                variance,
            )
            if _meets_gain_threshold(gains.max(), min_gain):
                split_index = int(
                    left_counts[_meets_gain_threshold(gains, gains.max()).argmax()]
                )
                pending += [
                    (start, split_index),
                    (start + split_index, size - split_index),
                ]
                continue
        yield {
            "start": start,
            "size": size,
            "mean_value": segment.min() + offsets.mean(),
        }


def _segment_in_memory(
    groups: GroupedData, min_points: int, min_gain: float
) -> DataFrame:
    @pandas_udf("array<struct<start: int, size: int, mean_value: double>>")
    def find_segments(value_arrays: pd.Series) -> pd.Series:
        return value_arrays.map(
            lambda values: list(_segment_values(values, min_points, min_gain))
        )

    collected = groups.agg(
        sort_array(collect_list(struct(TIME, VALUE))).alias("points")
    )
    segmented = collected.withColumn("found", find_segments(col("points")[VALUE]))
    start, size = col("start"), col("size")
    # The arrays are never empty. With plain `inline`, Spark would evaluate the UDF a second time to check that.
    return segmented.select(*SERIES_KEYS, "points", inline_outer("found")).select(
        *SERIES_KEYS,
        get("points", start)[TIME].alias("started_at"),
        get("points", start + size - 1)[TIME].alias("ended_at"),
        size.cast("long").alias("point_count"),
        "mean_value",
    )

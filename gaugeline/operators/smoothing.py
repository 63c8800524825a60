"""Exponential smoothing of whole series."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    first,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from gaugeline.functions.readings import health_flag
from gaugeline.operators.joins import join_lookup
from gaugeline.operators.ordered import (
    BLOCK,
    LAST_BLOCK,
    SAMPLES_PER_BLOCK,
    OrderedGroups,
)
from gaugeline.operators.series import SERIES_KEYS, TIME, VALUE, order_series_points
from gaugeline.schemas import NUMBER, build_schema


def smoothed_trend(readings: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Add the exponentially weighted moving average (EWMA) and its health flag to each point.

    The smoothed value is `alpha * value + (1 - alpha) * previous_smoothed_value`. Spark has no window function for
    a recurrence, so sorted blocks are streamed through `mapInArrow`.
    """
    if not 0 < alpha < 1:
        raise ValueError("The weight must lie strictly between 0 and 1")
    series = order_series_points(readings)
    seeded = (
        _with_block_seeds(series, alpha)
        if series.is_split
        else series.blocked.withColumn("seed", lit(None))
    )
    value = col(VALUE)
    is_block_start = row_number().over(series.window()) == 1
    initial_level = coalesce(alpha * value + (1 - alpha) * col("seed"), value)
    with_coefficients = seeded.withColumns(
        {
            "kept": when(is_block_start, 0.0).otherwise(1 - alpha),
            "added": when(is_block_start, initial_level).otherwise(alpha * value),
        }
    )
    sorted_rows = with_coefficients.sortWithinPartitions(
        *SERIES_KEYS, BLOCK, LAST_BLOCK, TIME
    ).drop(BLOCK, LAST_BLOCK, "seed")
    output_schema = build_schema(
        sorted_rows.drop("kept", "added").schema, smoothed_value=NUMBER
    )
    return sorted_rows.mapInArrow(_solve_recurrence, output_schema).withColumn(
        "smoothed_status", health_flag("round(smoothed_value, 6)")
    )


def _with_block_seeds(series: OrderedGroups, alpha: float) -> DataFrame:
    """Add a `seed` column holding the last smoothed value of the preceding block.

    Each block maps its incoming level to `kept * level + added`, and both coefficients are ordinary aggregates.
    """
    decay = 1 - alpha
    rows_from_end = row_number().over(series.window(reverse=True)) - 1
    blocks = (
        series.large_groups()
        .blocked.withColumn("age", rows_from_end)
        .groupBy(*SERIES_KEYS, BLOCK)
        .agg(
            F.pow(decay, count("*")).alias("kept"),
            F.sum(alpha * F.pow(decay, "age") * col(VALUE)).alias("added"),
            min_by(VALUE, TIME).alias("first_value"),
        )
    )
    # Beyond this many blocks, a value's weight decays below the smallest positive double.
    lookback_blocks = math.ceil(math.log(math.ulp(0), decay) / SAMPLES_PER_BLOCK)
    lookback_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(BLOCK)
        .rowsBetween(-lookback_blocks, -1)
    )
    seed = aggregate(
        collect_list(struct("kept", "added")).over(lookback_window),
        first("first_value").over(lookback_window),
        lambda level, block: block["kept"] * level + block["added"],
    )
    return join_lookup(
        series.blocked,
        broadcast(blocks.select(*SERIES_KEYS, BLOCK, seed.alias("seed"))),
        [*SERIES_KEYS, BLOCK],
    )


def _solve_recurrence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Evaluate `level = kept * level + added` for each row with a vectorized prefix scan (recursive doubling)."""
    level = 0.0
    for batch in batches:
        multipliers, offsets = (
            batch[name].to_numpy().copy() for name in ("kept", "added")
        )
        for stride in (1 << bit for bit in range((len(batch) - 1).bit_length())):
            offsets[stride:] += multipliers[stride:] * offsets[:-stride]
            multipliers[stride:] = multipliers[stride:] * multipliers[:-stride]
        levels = offsets + multipliers * level
        level = levels[-1]
        yield batch.drop_columns(["kept", "added"]).append_column(
            "smoothed_value", pa.array(levels)
        )

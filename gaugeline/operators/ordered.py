"""Skew-tolerant window functions over ordered groups of any size.

A plain window sends a whole group to one task, and one sensor may hold a third of all rows. `OrderedGroups`
range-partitions each oversized group into blocks, evaluates the window per block and exchanges only what adjacent
blocks need: overlap rows copied across a boundary, or one partial aggregate per block. Block boundaries come from a
sample; they affect task balance but never the result. If no group is oversized, the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    bool_or,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    get,
    lead,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from gaugeline.functions.folds import MergeableAggregate
from gaugeline.functions.times import floor_div
from gaugeline.operators.joins import join_lookup
from gaugeline.storage.scratch import materialize

# Session config that overrides the rows per block. The default is derived from the data size and cluster parallelism.
BLOCK_ROWS_CONF = "spark.gaugeline.blockRows"
MIN_BLOCK_ROWS = 100_000
DEFAULT_MAX_BLOCK_ROWS = 2_000_000
# The block size grows to keep the block count within this limit, which bounds all per-block state.
MAX_BLOCKS = 200_000
# Distinct sampled rows between block boundaries. Every block except a group's last has at least this many rows.
SAMPLES_PER_BLOCK = 32

BLOCK, LAST_BLOCK = "_block", "_last_block"
# Placeholder key for when all rows form one group. It is not a literal, which would turn joins into cross joins.
DUMMY_KEY = "_sole_key"


def get_rows_per_block(spark: SparkSession, total_rows: int) -> int:
    """Return the target number of rows from one group for a single task to process."""
    configured_size = spark.conf.get(BLOCK_ROWS_CONF, None)
    rows_per_task = total_rows // (2 * spark.sparkContext.defaultParallelism)
    size = (
        int(configured_size)
        if configured_size
        else min(max(rows_per_task, MIN_BLOCK_ROWS), DEFAULT_MAX_BLOCK_ROWS)
    )
    return max(size, total_rows // MAX_BLOCKS + 1)


class BoundedWindowColumns(NamedTuple):
    """Window columns that read at most `before` preceding rows and `after` following rows."""

    columns: Callable[[WindowSpec], dict[str, Column]]
    before: int = 0
    after: int = 0


NO_WINDOW_COLUMNS = BoundedWindowColumns(lambda window: {})


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order` within each group."""

    blocked: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_split: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        window_cols: BoundedWindowColumns = NO_WINDOW_COLUMNS,
        drop_repeats: bool = False,
        at_most: int | None = None,
        allow_copies: bool = False,
    ) -> OrderedGroups:
        """Split oversized groups into blocks and add `window_cols`, using one shuffle and one sort.

        The sort key must be unique within a group unless `drop_repeats` is set. In that case, rows with the same sort
        key may differ in one value column, and only the greatest is kept. The input is sampled eagerly, and is also
        counted unless `at_most` gives an upper bound on its row count.

        Set `allow_copies` if exact duplicates do not affect the caller's result. They are then deduplicated only when
        there are enough of them to skew a task.
        """
        if window_cols.before + window_cols.after > SAMPLES_PER_BLOCK:
            raise ValueError(
                f"A block can lend its neighbours at most {SAMPLES_PER_BLOCK} rows"
            )
        if not keys:
            df, keys = df.withColumn(DUMMY_KEY, pmod(F.hash(*order), lit(1))), [
                DUMMY_KEY
            ]
        skew = _measure_skew(
            df, keys, order, window_cols, df.count() if at_most is None else at_most
        )
        value_cols = [name for name in df.columns if name not in (*keys, *order)]
        if drop_repeats and skew.has_piles:
            max_aggs = [F.max(name).alias(name) for name in value_cols]
            df = (
                df.groupBy(*keys, *order).agg(*max_aggs).select(*df.columns)
                if value_cols
                else df.distinct()
            )
        elif allow_copies and skew.has_piles:
            df = df.distinct()

        groups = cls(
            _assign_blocks(df, keys, order, skew),
            tuple(keys),
            tuple(order),
            skew.marks is not None,
        )
        blocked = groups.blocked
        if drop_repeats and not skew.has_piles:
            sort_key = struct(*order)
            is_duplicate = (
                lead(sort_key)
                .over(groups.window().orderBy(*order, *value_cols))
                .eqNullSafe(sort_key)
            )
            blocked = blocked.withColumn("_is_repeat", is_duplicate).filter(
                "NOT _is_repeat"
            )
        without_overlap = blocked.withColumns(
            window_cols.columns(groups.window())
        ).filter("NOT _is_lent")
        return replace(groups, blocked=without_overlap.drop("_is_repeat", "_is_lent"))

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop(BLOCK, LAST_BLOCK, DUMMY_KEY)

    def window(self, reverse: bool = False) -> WindowSpec:
        """Return the window spec over a single block."""
        order = map(desc, self.order) if reverse else self.order
        return Window.partitionBy(*self.keys, BLOCK, LAST_BLOCK).orderBy(*order)

    def small_groups(self) -> GroupedData:
        """Return the groups that fit in one block, ready to aggregate without another shuffle."""
        return self.blocked.filter(col(LAST_BLOCK) == 0).groupBy(
            *self.keys, BLOCK, LAST_BLOCK
        )

    def large_groups(self) -> OrderedGroups:
        """Return the groups that were split into blocks. There are at most about `MAX_BLOCKS` of them."""
        return replace(self, blocked=self.blocked.filter(col(LAST_BLOCK) > 0))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply `func` to add or modify columns other than the key and order columns."""
        return replace(self, blocked=func(self.blocked))

    def narrowed(self, condition: Column) -> OrderedGroups:
        """Filter to the few rows a running aggregate needs. Split groups are materialized, as it reads them twice."""
        filtered = self.blocked.filter(condition)
        return replace(
            self, blocked=materialize(filtered) if self.is_split else filtered
        )

    def with_running(
        self, reverse: bool = False, inclusive: bool = True, **folds: MergeableAggregate
    ) -> OrderedGroups:
        """Add running aggregates over preceding rows (following if `reverse`), plus the current row if `inclusive`."""
        frame = self.window(reverse).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        local = self.blocked.withColumns(
            {name: agg.of_rows(lambda f: f.over(frame)) for name, agg in folds.items()}
        )
        if not self.is_split:
            return replace(self, blocked=local)

        per_block = self.large_groups().blocked.groupBy(*self.keys, BLOCK)
        partials = per_block.agg(
            *(agg.of_rows(lambda f: f).alias(name) for name, agg in folds.items())
        )
        block_window = Window.partitionBy(*self.keys).orderBy(
            desc(BLOCK) if reverse else BLOCK
        )
        preceding = block_window.rowsBetween(Window.unboundedPreceding, -1)
        prefixes = (
            agg.of_parts(col(name), lambda f: f.over(preceding)).alias(name)
            for name, agg in folds.items()
        )
        block_prefixes = partials.select(
            *self.keys, BLOCK, struct(*prefixes).alias("_carry")
        )
        merged = join_lookup(
            local, broadcast(block_prefixes), [*self.keys, BLOCK]
        ).withColumns(
            {
                name: agg.merge(col("_carry")[name], col(name))
                for name, agg in folds.items()
            }
        )
        return replace(self, blocked=merged.drop("_carry"))


class _SkewProfile(NamedTuple):
    """Skew statistics estimated from a sample.

    `marks` holds a sorted array for each oversized group, with three sort keys per block boundary: the first row
    copied to the next block, the first row of that block, and its first row not copied back to the previous block.
    `has_piles` is true if duplicate sort keys inflate a block. No boundary can separate those rows, so they must be
    deduplicated before the shuffle.
    """

    marks: DataFrame | None = None
    most_marks: int = 0
    has_piles: bool = False


def _measure_skew(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    window_cols: BoundedWindowColumns,
    total_rows: int,
) -> _SkewProfile:
    spark = df.sparkSession
    block_size = get_rows_per_block(spark, total_rows)
    if total_rows <= block_size:
        return _SkewProfile()
    sort_keys = df.select(*keys, struct(*order).alias("position"))
    sample = (
        sort_keys.sample(min(1.0, SAMPLES_PER_BLOCK / block_size), seed=1)
        .groupBy(*keys, "position")
        .count()
    )
    index = col("passed")
    offsets = lit([-window_cols.before, 0, window_cols.after])
    mark_offsets = F.filter(
        offsets,
        lambda offset: (index > offset) & ((index - offset) % SAMPLES_PER_BLOCK == 0),
    )
    blocks = (
        sample.withColumn(
            "passed",
            row_number().over(Window.partitionBy(*keys).orderBy("position")) - 1,
        )
        .groupBy(*keys, floor_div(index, SAMPLES_PER_BLOCK))
        .agg(
            flatten(collect_list(array_repeat("position", F.size(mark_offsets)))).alias(
                "_marks"
            ),
            (F.sum("count") > 2 * SAMPLES_PER_BLOCK).alias("has_piles"),
        )
    )
    groups = blocks.groupBy(*keys).agg(
        sort_array(flatten(collect_list("_marks"))).alias("_marks"),
        bool_or("has_piles").alias("has_piles"),
    )
    # Collect the boundaries (at most about MAX_BLOCKS) so every later stage sees the same ones, even on retry.
    collected = groups.filter((F.size("_marks") > 1) | col("has_piles")).toArrow()
    max_marks = pc.max(pc.list_value_length(collected["_marks"])).as_py() or 0
    marks = (
        spark.createDataFrame(collected, groups.schema).drop("has_piles")
        if max_marks > 1
        else None
    )
    return _SkewProfile(marks, max_marks, any(collected["has_piles"].to_pylist()))


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], skew: _SkewProfile
) -> DataFrame:
    """Assign each row a block by binary search of its group's marks, and copy overlap rows to the adjacent block."""
    if skew.marks is None:
        return df.withColumns(
            {BLOCK: lit(0), LAST_BLOCK: lit(0), "_is_lent": lit(False)}
        )
    index = col("_passed")
    indexed = join_lookup(df, broadcast(skew.marks), keys).withColumn("_passed", lit(0))
    for bit in reversed(range(skew.most_marks.bit_length())):
        is_past_mark = get("_marks", index + ((1 << bit) - 1)) <= struct(*order)
        indexed = indexed.withColumn(
            "_passed", index + when(is_past_mark, 1 << bit).otherwise(0)
        )

    def to_block_id(mark_count: Column) -> Column:
        return floor_div(mark_count + 1, 3)

    shifts = (
        when(index % 3 == 0, lit([0]))
        .when(index % 3 == 1, lit([0, 1]))
        .otherwise(lit([0, -1]))
    )
    last_block = to_block_id(zeroifnull(array_size("_marks"))).alias(LAST_BLOCK)
    exploded = indexed.select(*df.columns, index, last_block).withColumn(
        "_shift", explode(shifts)
    )
    shift = col("_shift")
    return exploded.withColumns(
        {BLOCK: to_block_id(index) + shift, "_is_lent": shift != 0}
    ).drop("_passed", "_shift")


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    at: Column,
    value: Column,
    width: int,
    folds: dict[str, Callable[[Column], MergeableAggregate]],
    ties: Sequence[str] = (),
    drop_repeats: bool = False,
) -> DataFrame:
    """Add aggregates of `value` over a trailing range window of size `width`, excluding the current row.

    `at` must be an integer column; together with `ties` it forms the `OrderedGroups` sort key. Spark recomputes each
    sliding frame from scratch, which is quadratic for a dense series. Instead, `at` is bucketed by `width`, so each
    frame is a prefix of the row's own bucket plus a suffix of the previous one: two running aggregates.
    """
    is_copy = col("_is_copy")
    value_col = col("_value")
    copy_flags = when(value_col.isNull(), lit([False])).otherwise(lit([False, True]))
    bucketed = (
        df.withColumns({"_at": at, "_value": value})
        .withColumn("_is_copy", explode(copy_flags))
        .withColumns(
            {
                "_span": floor_div(col("_at"), width) + is_copy.cast("int"),
                "_at": pmod("_at", width),
            }
        )
    )
    prefixes = {
        name: make_agg(when(~is_copy, value_col)) for name, make_agg in folds.items()
    }
    suffixes = {
        f"_{name}_before": make_agg(when(is_copy, value_col))
        for name, make_agg in folds.items()
    }
    buckets = OrderedGroups.of(
        bucketed,
        [*keys, "_span"],
        ["_at", "_is_copy", *ties],
        drop_repeats=drop_repeats,
    )
    scanned = buckets.with_running(inclusive=False, **prefixes).with_running(
        reverse=True, inclusive=False, **suffixes
    )
    merged_cols = (
        agg.merge(col(f"_{name}_before"), col(name)).alias(name)
        for name, agg in prefixes.items()
    )
    return scanned.rows.filter(~is_copy).select(*df.columns, *merged_cols)

"""Test that splitting hot keys across tasks balances the load without changing results."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    lag,
    lead,
    row_number,
    spark_partition_id,
    var_pop,
    when,
)

from gaugeline.functions import folds
from gaugeline.operators.joins import tiled_join, join_lookup, join_salted_lookup
from gaugeline.operators.ordered import (
    BLOCK,
    BLOCK_ROWS_CONF,
    BoundedWindowColumns,
    OrderedGroups,
    with_trailing_aggregates,
)
from gaugeline.schemas import COUNT, NUMBER, TEXT, build_schema
from gaugeline.session import session_settings
from tests.comparison import assert_rows_equal
from tests.samples import make_df

SCHEMA = build_schema(key=TEXT, at=COUNT, value=NUMBER)
BASE_COLUMNS = ("key", "at", "value")


@pytest.fixture(scope="module")
def samples() -> list[tuple]:
    rng = random.Random(3)
    group_sizes = {"hot": 400, None: 70, "edge": 33, "small": 5}
    return [
        (key, at, None if rng.random() < 0.1 or 0 < at < 150 else 1e6 + rng.random())
        for key, size in group_sizes.items()
        for at in rng.sample(range(-300, 600), size)
    ]


def test_only_hot_groups_are_split_into_balanced_blocks(spark):
    df = spark.range(30_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 100).alias("key"), "id"
    )
    with session_settings(spark, {BLOCK_ROWS_CONF: "1000"}):
        groups = OrderedGroups.of(df, ["key"], ["id"])
    assert (
        groups.blocked.groupBy("key", BLOCK).count().agg(F.max("count")).first()[0]
        < 2000
    )
    assert_rows_equal(groups.large_groups().rows.groupBy("key").count(), [(-1, 10_000)])
    assert not OrderedGroups.of(df, ["key"], ["id"]).is_split


@pytest.mark.parametrize("before, after", [(0, 1), (1, 1), (30, 2), (32, 0)])
def test_bounded_windows_span_block_boundaries(
    spark, samples, tiny_blocks, before, after
):
    def build_columns(window):
        return {
            "next": lead("at", after).over(window),
            "recent": F.sum("at").over(window.rowsBetween(-before, 0)),
        }

    df = make_df(spark, samples, SCHEMA)
    groups = OrderedGroups.of(
        df, ["key"], ["at"], BoundedWindowColumns(build_columns, before, after)
    )
    assert_rows_equal(
        groups.rows,
        df.withColumns(build_columns(Window.partitionBy("key").orderBy("at"))),
    )
    with pytest.raises(ValueError):
        OrderedGroups.of(
            df, ["key"], ["at"], BoundedWindowColumns(build_columns, before=33)
        )


def test_group_splits_into_over_a_thousand_blocks_from_sparse_sample(spark):
    df = spark.range(300_000).selectExpr(
        "id % 2 AS key", "id div 4 AS at", "id AS value"
    )
    window_columns = BoundedWindowColumns(
        lambda window: {
            "span": lead("value").over(window) - lag("value", 2).over(window)
        },
        2,
        1,
    )
    with session_settings(spark, {BLOCK_ROWS_CONF: "128"}):
        groups = OrderedGroups.of(
            df, ["key"], ["at"], window_columns, drop_repeats=True
        )
    numbered_df = groups.with_running(number=folds.row_count()).blocked
    actual_df = numbered_df.selectExpr(
        f"max({BLOCK}) > 1000",
        "count(*)",
        "count_if(span = 12)",
        "every(number = at + 1)",
    )
    assert_rows_equal(actual_df, [(True, 150_000, 150_000 - 6, True)])


@pytest.mark.parametrize("copies, shuffles", [(50, 1), (10_000, 2)])
def test_deduplication_adds_a_shuffle_only_for_heavily_duplicated_keys(
    spark, capsys, copies, shuffles
):
    df = spark.range(30_000).selectExpr(
        "id % 2 AS key", f"greatest(id, {copies}) AS at", "id AS value"
    )
    with session_settings(spark, {BLOCK_ROWS_CONF: "1000"}):
        groups = OrderedGroups.of(df, ["key"], ["at"], drop_repeats=True)
    numbered_df = groups.blocked.withColumn("place", row_number().over(groups.window()))
    numbered_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == shuffles
    assert_rows_equal(groups.rows, df.groupBy("key", "at").max("value"))


@pytest.mark.parametrize("reverse, inclusive", [(False, True), (True, False)])
def test_running_aggregates_carry_across_blocks(
    spark, samples, tiny_blocks, reverse, inclusive
):
    df = make_df(spark, samples, SCHEMA)
    actual = OrderedGroups.of(df, ["key"], ["at"]).with_running(
        reverse,
        inclusive,
        low=folds.least("value"),
        sum=folds.total("value"),
        moments=folds.moments("value"),
    )
    window = Window.partitionBy("key").orderBy(desc("at") if reverse else "at")
    running_window = window.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    assert_rows_equal(
        actual.rows.selectExpr(
            *BASE_COLUMNS, "low", "sum", "moments.mean", "moments.m2 / moments.n"
        ),
        df.select(
            "*",
            *(
                agg_fn("value").over(running_window)
                for agg_fn in (F.min, F.sum, avg, var_pop)
            ),
        ),
    )


def test_global_row_numbering_without_partition_keys(spark, tiny_blocks):
    numbered = OrderedGroups.of(spark.range(200), [], ["id"]).with_running(
        number=folds.row_count()
    )
    assert numbered.is_split
    assert_rows_equal(numbered.rows, [(i, i + 1) for i in range(200)])


def test_trailing_aggregates_match_brute_force(spark, samples, either_block_size):
    width, expected = 250, []
    for key, at, _ in samples:
        values = [
            v
            for k, a, v in samples
            if k == key and at - width <= a < at and v is not None
        ]
        expected.append(
            (key, at, len(values), statistics.pvariance(values))
            if values
            else (key, at, None, None)
        )
    df = make_df(spark, samples, SCHEMA)
    actual_df = with_trailing_aggregates(
        df, ["key"], col("at"), col("value"), width, {"m": folds.moments}
    )
    assert_rows_equal(actual_df.selectExpr("key", "at", "m.n", "m.m2 / m.n"), expected)


def test_salted_lookup_distributes_hot_key_and_matches_unsalted_join(spark, samples):
    df = make_df(spark, samples, SCHEMA)
    counts_df = df.groupBy("key").count().filter("count > 5")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        salted_df = join_salted_lookup(
            df, counts_df, ["key"], "count", rows_per_salt=10
        )
        assert (
            salted_df.filter("key = 'hot'")
            .select(spark_partition_id())
            .distinct()
            .count()
            > 2
        )
        assert_rows_equal(salted_df, join_lookup(df, counts_df, ["key"], "inner"))


@pytest.mark.parametrize("left_hot, right_hot", [(120, 90), (1, 3000), (3000, 1)])
def test_tiled_join_balances_skew_on_either_side_and_matches_plain_join(
    spark, left_hot, right_hot
):
    def make_skewed_df(hot_row_count: int, value_col: str):
        return spark.range(-hot_row_count, 20).selectExpr(
            "nullif(greatest(id, -1), 7) AS key", f"id AS {value_col}"
        )

    left_df = make_skewed_df(left_hot, "one")
    right_df = make_skewed_df(right_hot, "other")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = tiled_join(left_df, right_df, "key", pairs_per_tile=50)
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert max(partition_sizes) < sum(partition_sizes) / 2
        assert_rows_equal(joined_df, left_df.join(right_df, "key"))
    assert tiled_join(left_df.limit(0), right_df, "key").isEmpty()

"""Shared join helpers: null-safe joins, upserts and salted joins for skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gaugeline.storage.scratch import materialize

ROWS_PER_SALT = 250_000
MAX_SALTED_KEYS = 5_000


def build_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str], nulls_match: bool = True
) -> Column:
    """Build an equi-join condition between two aliased DataFrames, null-safe by default."""
    key_pairs = (
        (col(f"{left_alias}.{key}"), col(f"{right_alias}.{key}")) for key in keys
    )
    return reduce(
        and_,
        (
            left.eqNullSafe(right) if nulls_match else left == right
            for left, right in key_pairs
        ),
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of `lookup` to `df` using a null-safe join on `keys`."""
    lookup_cols = (f"lookup.{name}" for name in lookup.columns if name not in keys)
    joined = df.alias("rows").join(
        lookup.alias("lookup"), build_join_condition("rows", "lookup", keys), how
    )
    return joined.select("rows.*", *lookup_cols)


def join_salted_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a salted inner `join_lookup`, for skewed keys and a lookup too large to broadcast.

    The lookup must have one row per key, with that key's approximate row count in `count_col`. A salt bucket holds
    `rows_per_salt` rows, or 1/`MAX_SALTED_KEYS` of all rows if that is more. Keys that exceed one bucket are salted
    and their lookup row is replicated for each salt. Only those hot keys are broadcast, and there are at most
    `MAX_SALTED_KEYS` of them.
    """
    bucket_size = lookup.agg(
        greatest(F.sum(count_col) / MAX_SALTED_KEYS, lit(rows_per_salt))
    ).scalar()
    lookup = lookup.withColumn(
        "_salts", greatest(ceil(col(count_col) / bucket_size), lit(1))
    )
    num_salts = col("_salts")
    with_salt_counts = join_lookup(
        df, broadcast(lookup.filter(num_salts > 1).select(*keys, num_salts)), keys
    )
    salted = with_salt_counts.withColumn(
        "_salt", zeroifnull(pmod(_deterministic_salt(df), num_salts))
    )
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return join_lookup(salted, replicated, [*keys, "_salt"], "inner").drop(
        "_salts", "_salt"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, pairs_per_tile: int = ROWS_PER_SALT
) -> DataFrame:
    """Inner join on a `key` that may be skewed on both sides. Each side is read twice, so both should be materialized.

    A tile produces `pairs_per_tile` output rows, or 1/`MAX_SALTED_KEYS` of the total if that is more. Larger keys are
    split into a grid of tiles shaped to minimize replication: each left row goes to one grid row and each right row
    to one grid column, so every pair is joined once. Only grid sizes are broadcast, at most `MAX_SALTED_KEYS` of them.
    """
    left_counts, right_counts = (
        df.groupBy(key).agg(count("*").cast("double")) for df in (left, right)
    )
    counts = materialize(
        left_counts.toDF(key, "_left").join(right_counts.toDF(key, "_right"), key)
    )
    pairs = col("_left") * col("_right")
    tiles = ceil(
        pairs
        / counts.agg(
            greatest(F.sum(pairs) / MAX_SALTED_KEYS, lit(pairs_per_tile))
        ).first()[0]
    )
    height = least(tiles, ceil(sqrt(tiles * col("_left") / col("_right"))))
    grids = counts.filter(tiles > 1).select(
        key, height.alias("_row"), ceil(tiles / height).alias("_column")
    )

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = zeroifnull(pmod(_deterministic_salt(df), col(salt_col)))
        replicas = explode(sequence(lit(0), zeroifnull(col(replica_col) - 1)))
        return (
            df.join(broadcast(grids), key, "left")
            .withColumn(salt_col, salt)
            .withColumn(replica_col, replicas)
        )

    axes = ["_row", "_column"]
    return (
        assign_tiles(left, *axes)
        .join(assign_tiles(right, *reversed(axes)).hint("merge"), [key, *axes])
        .drop(*axes)
    )


def _deterministic_salt(df: DataFrame) -> Column:
    """Hash each row with its partition ID, which spreads duplicates and, unlike `rand`, is stable on task retry."""
    return xxhash64(*df.columns, spark_partition_id())


def upsert(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], nulls_match: bool = True
) -> DataFrame:
    """Merge `updates` into `target` on `keys`, replacing matched rows and inserting unmatched ones."""
    flagged = updates.withColumn("_changed", lit(True))
    joined = target.alias("old").join(
        flagged.alias("new"),
        build_join_condition("old", "new", keys, nulls_match),
        "full",
    )
    merged_cols = (
        when(col("_changed"), col(f"new.{name}"))
        .otherwise(col(f"old.{name}"))
        .alias(name)
        for name in target.columns
    )
    return joined.select(*merged_cols)


def get_max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the `value_cols` of each key's greatest row by `order_by`. Nulls sort lowest and NaN sorts highest.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    max_row = F.max(struct(struct(*order_by).alias("_rank"), *value_cols))
    return (
        df.groupBy(*keys)
        .agg(max_row.alias("_best"))
        .select(*keys, *(f"_best.{name}" for name in value_cols))
    )

"""Range-partition records into shards of nearly equal byte size, using splitters from size-weighted key samples.

A record's key is the hash of its text followed by its `doc_id`, so sources and languages are spread across all
shards and identical texts are adjacent. Range sizes are computed exactly, and an oversized range is resampled and
split: between groups of identical texts if it has several, and within a group only if that group alone is too large.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    lpad,
    octet_length,
    pandas_udf,
    pmod,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gaugeline.llm.corpus import text_or_empty
from gaugeline.llm.tasks import offsets
from gaugeline.storage.folders import escape_glob
from gaugeline.storage.scratch import materialize

RECORD_OVERHEAD = 16
GROUP_DIGITS = 16
KEY_DTYPE = "S32"
SAMPLES_PER_SPLIT = 8


def record_size() -> Column:
    """Return the text's UTF-8 byte length (zero if null) plus a fixed per-record overhead."""
    return (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD).alias("size")


def assign_shards(
    docs: DataFrame, shards: int, tolerance: float = 0.02, range_bytes: int = 1 << 31
) -> DataFrame:
    """Return each row as a `record` struct with its `size`, `shard` and contiguous `slot` in that shard (both 0-based).

    Shard boundaries deviate from their ideal positions by at most `tolerance` of a shard or one record, whichever is
    larger. No shard is left empty to meet that bound. Each task sorts at most about `range_bytes`, regardless of
    shard size. The result depends only on the input rows. Duplicate rows get consecutive slots, a null id sorts first
    in its group, and empty input returns no rows.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    spark = docs.sparkSession
    records_df = docs.select(struct("*").alias("record"), record_size(), _key())
    ranges = _compute_balanced_ranges(
        materialize(records_df.select("key", "size")), shards, tolerance, range_bytes
    )
    sizes = ranges["bytes"].to_numpy()
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(sizes.sum() // range_bytes) + 1,
    )
    ranges["shard"], ranges["task"] = _assign_ranges_to_parts(
        sizes, shards
    ), _assign_ranges_to_parts(sizes, num_tasks)
    ranges["rows_before"] = ranges.groupby("shard")["rows"].cumsum() - ranges["rows"]
    lookup_df = _create_range_lookup(
        spark,
        ranges[["shard", "task", "rows_before"]],
        "shard int, task int, rows_before long",
    )
    indexed_df = records_df.withColumn(
        "range", _range_index(spark, ranges["first"][1:])
    )
    assigned_df = indexed_df.join(lookup_df, "range").repartitionById(num_tasks, "task")
    slot = (
        col("rows_before")
        + row_number().over(Window.partitionBy("task", "range").orderBy("key"))
        - 1
    )
    return assigned_df.select("record", "size", "shard", slot.alias("slot"))


def write_shards(docs: DataFrame, location: str, shards: int) -> None:
    """Write `slot` and `record` as Parquet to a new directory, partitioned into `shard=<n>` subdirectories."""
    sharded_df = assign_shards(docs, shards).sortWithinPartitions("shard", "slot")
    sharded_df.select("shard", "slot", "record").write.partitionBy("shard").parquet(
        str(location)
    )


def read_shards(
    spark: SparkSession, location: str, record_schema: StructType
) -> DataFrame:
    """Read `slot`, `record` and `shard` from the output of `write_shards`, given the schema of its input rows."""
    schema = (
        StructType()
        .add("slot", "long")
        .add("record", record_schema)
        .add("shard", "integer")
    )
    return spark.read.schema(schema).parquet(escape_glob(str(location)))


def _key() -> Column:
    parts = xxhash64(text_or_empty()), col("doc_id").cast("long")
    return concat_ws(
        "", *(lpad(F.hex(part), GROUP_DIGITS, "0") for part in parts)
    ).alias("key")


def _range_index(spark: SparkSession, splitters: pd.Series | list[str]) -> Column:
    broadcast_bounds = spark.sparkContext.broadcast(
        np.unique(np.array(list(splitters), KEY_DTYPE))
    )

    @pandas_udf("long")
    def search(keys: pd.Series) -> pd.Series:
        return pd.Series(
            np.searchsorted(
                broadcast_bounds.value, keys.to_numpy(KEY_DTYPE), side="right"
            )
        )

    return zeroifnull(search.asNondeterministic()("key"))


def _create_range_lookup(
    spark: SparkSession, range_values: pd.DataFrame, schema: str
) -> DataFrame:
    """Build a broadcast lookup table. It is small: a few dozen ranges per shard, plus a few per `range_bytes`."""
    return broadcast(
        spark.createDataFrame(
            list(range_values.itertuples(name=None)), f"range long, {schema}"
        )
    )


def _compute_balanced_ranges(
    keys_df: DataFrame, shards: int, tolerance: float, range_bytes: int
) -> pd.DataFrame:
    """Return the ranges in key order, each with its exact `bytes` and `rows` and its `first` and `last` key."""
    splitters = []
    while True:
        ranges = _compute_range_stats(keys_df, splitters)
        split_counts = _compute_split_counts(ranges, shards, tolerance, range_bytes)
        oversized = ranges.assign(pieces=split_counts)[
            (split_counts > 1) & (ranges["first"] != ranges["last"])
        ]
        if oversized.empty:
            return ranges
        splitters = list(ranges["first"][1:])
        for range_id, sample in _sample_keys(keys_df, splitters, oversized).groupby(
            "range"
        ):
            splitters += _choose_splitters(sample, oversized.loc[range_id])


def _compute_range_stats(keys_df: DataFrame, splitters: list[str]) -> pd.DataFrame:
    grouped = keys_df.withColumn(
        "range", _range_index(keys_df.sparkSession, splitters)
    ).groupBy("range")
    stats_df = grouped.agg(F.sum("size"), count("*"), F.min("key"), F.max("key")).drop(
        "range"
    )
    return (
        stats_df.toDF("bytes", "rows", "first", "last")
        .toArrow()
        .sort_by("first")
        .to_pandas()
    )


def _compute_split_counts(
    ranges: pd.DataFrame, shards: int, tolerance: float, range_bytes: int
) -> np.ndarray:
    """Return the number of subranges to split each range into, targeting half of its size limit.

    The limit is half a shard (capped at `range_bytes`), or `tolerance` of a shard for a range on a shard boundary.
    """
    sizes = ranges["bytes"].to_numpy()
    shard_bytes = max(sizes.sum(), 1) / shards
    shard_ids = np.minimum(offsets(sizes) // shard_bytes, shards - 1)
    coarse_limit = min(shard_bytes / 2, range_bytes)
    limits = np.where(
        (np.diff(shard_ids) > 0) & (sizes <= coarse_limit),
        tolerance * shard_bytes,
        coarse_limit,
    )
    min_splits = 2 if len(sizes) < shards else 1
    return np.where(sizes > limits, np.ceil(2 * sizes / limits), min_splits).astype(
        np.int64
    )


def _sample_keys(
    keys_df: DataFrame, splitters: list[str], oversized: pd.DataFrame
) -> pd.DataFrame:
    """Sample keys from the oversized ranges in proportion to size, weighting each by the bytes it represents.

    A range's last key is always included, so every pass splits each oversized range at least once.
    """
    spark = keys_df.sparkSession
    rates = oversized.assign(
        stride=oversized["bytes"] / (oversized["pieces"] * SAMPLES_PER_SPLIT)
    )
    indexed_df = keys_df.withColumn("range", _range_index(spark, splitters))
    candidates_df = indexed_df.join(
        _create_range_lookup(
            spark, rates[["stride", "last"]], "stride double, last string"
        ),
        "range",
    )
    uniform = pmod(xxhash64("key", lit(len(splitters))), lit(1 << 53)) / (1 << 53)
    sampled_df = candidates_df.where(
        (uniform * col("stride") < col("size")) | (col("key") == col("last"))
    )
    weighted_df = sampled_df.groupBy("range", "key").agg(
        F.sum(greatest("size", "stride")).alias("weight")
    )
    return weighted_df.toArrow().sort_by("key").to_pandas()


def _choose_splitters(sample: pd.DataFrame, range_stats: pd.Series) -> list[str]:
    cum_weights = sample["weight"].cumsum().to_numpy()
    quantiles = (
        cum_weights[-1] * np.arange(1, range_stats["pieces"]) / range_stats["pieces"]
    )
    split_keys = [
        *sample["key"].iloc[np.searchsorted(cum_weights, quantiles)],
        range_stats["last"],
    ]
    if range_stats["first"][:GROUP_DIGITS] == range_stats["last"][:GROUP_DIGITS]:
        return split_keys
    prefixes = pd.Series(split_keys).str[:GROUP_DIGITS]
    # A group spanning two quantiles is large, so isolate it with an upper bound too: "~" sorts after every hex digit.
    return [*prefixes, *(prefixes[prefixes.duplicated()] + "~")]


def _assign_ranges_to_parts(sizes: np.ndarray, num_parts: int) -> np.ndarray:
    """Assign consecutive ranges to parts, ending each part at the range boundary nearest to its ideal end."""
    bounds = offsets(sizes)
    part_ids = np.arange(1, num_parts)
    nearest_bounds = np.searchsorted(
        bounds[:-1] + sizes / 2, bounds[-1] / num_parts * part_ids
    )
    extra_ranges = np.clip(
        np.maximum.accumulate(nearest_bounds - part_ids),
        0,
        max(len(sizes) - num_parts, 0),
    )
    return np.searchsorted(part_ids + extra_ranges, np.arange(len(sizes)), side="right")

"""Incremental exact deduplication of batches against immutable snapshots, prefiltered by binary fuse filters.

Texts are duplicates if they are identical after lowercasing A to Z; null is treated as empty. Each batch is stored as a
snapshot: its distinct texts bucketed by SHA-256 digest, plus static filters of those digests. Only digests that pass a
snapshot's filters are joined to its buckets and compared byte for byte. Texts are shuffled only once, on write.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    conv,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    min_by,
    raise_error,
    sequence,
    sha2,
    shiftright,
    size,
    substring,
    unhex,
    when,
)

from gaugeline.llm.corpus import (
    ascii_lower,
    split_by_id_descending,
    deduplicate_by_id,
    select_texts,
    exclude_documents,
)
from gaugeline.llm.fuse_filter import FuseFilter
from gaugeline.llm.segments import Segment, SegmentStore
from gaugeline.operators.joins import join_salted_lookup
from gaugeline.storage.folders import escape_glob
from gaugeline.storage.scratch import materialize, new_location

ENTRY_SCHEMA = "digest binary, body binary, doc_id long, copies long"
# Each filter covers one block: the digests that share a `depth`-bit prefix, up to about `FILTER_KEYS` of them.
FILTER_SCHEMA = "snapshot int, depth int, block long, filter binary"
FILTER_KEYS = 500_000


class SnapshotStore:
    """Stores the texts of all ingested batches at `location`."""

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self._spark = spark
        self._store = SegmentStore(spark, location, ENTRY_SCHEMA, buckets)

    def ingest(self, docs: DataFrame, batch_id: str) -> DataFrame:
        """Ingest a batch and return `digest`, `copies` (within the batch) and `keep_id` for each distinct text in it.

        `keep_id` is the largest `doc_id` in the earliest batch that contained the text. Ingestion is idempotent:
        repeating a `batch_id` adds nothing and returns the same result.
        """
        snapshot = self._store.of_batch(batch_id) or self._take_snapshot(docs, batch_id)
        entries = self._store.read(snapshot)
        prior_snapshots = self._store.live()[: snapshot.number]
        if not prior_snapshots:
            return entries.select("digest", "copies", col("doc_id").alias("keep_id"))
        candidates = materialize(self._screen(snapshot, prior_snapshots))
        matches = reduce(
            DataFrame.union,
            (self._verify(entries, candidates, prior) for prior in prior_snapshots),
        )
        earliest_matches = matches.groupBy("digest").agg(
            min_by("keep_id", "snapshot").alias("keep_id")
        )
        joined_df = entries.join(earliest_matches, "digest", "left")
        return joined_df.select(
            "digest", "copies", coalesce("keep_id", "doc_id").alias("keep_id")
        )

    def _take_snapshot(self, docs: DataFrame, batch_id: str) -> Segment:
        snapshot = self._store.write(_deduplicate_batch(docs), batch_id)
        snapshot_number = snapshot.number
        entries = self._store.read(snapshot)
        depth = max(
            entries.count() // FILTER_KEYS, self._store.buckets - 1
        ).bit_length()

        def build_filter(key: tuple, digests: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame(
                [
                    (
                        snapshot_number,
                        depth,
                        key[0],
                        FuseFilter.of(_to_filter_keys(digests)).to_bytes(),
                    )
                ]
            )

        _group_by_block(entries, depth).applyInPandas(
            build_filter, FILTER_SCHEMA
        ).write.parquet(self._store.path(snapshot, "filters"))
        self._store.commit(snapshot)
        return snapshot

    def _screen(
        self, incoming: Segment, prior_snapshots: Sequence[Segment]
    ) -> DataFrame:
        """Return the candidate `snapshot` and `digest` pairs that pass the filters.

        Digests and filters are cogrouped at the maximum block depth, so a task holds one filter per snapshot at a time.
        """
        max_depth = (
            self._filters(incoming, *prior_snapshots).agg(F.max("depth")).first()[0]
            or 0
        )
        fanout = call_function(
            "shiftleft", lit(1).cast("long"), max_depth - col("depth")
        )
        sub_blocks = sequence(col("block") * fanout, (col("block") + 1) * fanout - 1)
        filters = (
            self._filters(*prior_snapshots)
            .withColumn("block", explode(sub_blocks))
            .groupBy("block")
        )
        cogrouped = _group_by_block(self._store.read(incoming), max_depth).cogroup(
            filters
        )
        return cogrouped.applyInPandas(_probe_filters, "snapshot int, digest binary")

    def _verify(
        self, entries: DataFrame, candidates: DataFrame, snapshot: Segment
    ) -> DataFrame:
        snapshot_candidates = candidates.where(col("snapshot") == snapshot.number).hint(
            "shuffle_hash"
        )
        incoming_df = entries.select("digest", "body").join(
            snapshot_candidates, "digest"
        )
        stored_df = self._store.read(snapshot).join(
            snapshot_candidates, "digest", "left_semi"
        )
        stored_df = stored_df.select(
            "digest", col("body").alias("stored_body"), col("doc_id").alias("keep_id")
        )
        # A plain equality would become a join key, making Spark shuffle both sides despite the bucketing.
        bodies_match = least("body", "stored_body") == greatest("body", "stored_body")
        return (
            incoming_df.join(stored_df.hint("merge"), "digest")
            .where(bodies_match)
            .select("digest", "snapshot", "keep_id")
        )

    def _filters(self, *snapshots: Segment) -> DataFrame:
        paths = (
            escape_glob(self._store.path(snapshot, "filters")) for snapshot in snapshots
        )
        return self._spark.read.schema(FILTER_SCHEMA).parquet(*paths)


def find_exact_duplicates(docs: DataFrame, batches: int = 3) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` (of the lowercased text) for each row.

    The largest `doc_id` in each duplicate group is kept; null ids rank lowest. The table is ingested in `batches` id
    ranges in descending order, which limits peak shuffle space without affecting the result. Repeated rows are each
    counted and returned. An empty table returns no rows.
    """
    store = SnapshotStore(
        docs.sparkSession, new_location(docs.sparkSession, "snapshots")
    )
    batch_results = [
        store.ingest(batch, str(i))
        for i, batch in enumerate(split_by_id_descending(docs, batches))
    ]
    groups = (
        reduce(DataFrame.union, batch_results)
        .groupBy("digest", "keep_id")
        .agg(F.sum("copies").alias("group_size"))
    )
    members = join_salted_lookup(
        _digested(docs).drop("body"), materialize(groups), ["digest"], "group_size"
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return members.select(
        "doc_id",
        "keep_id",
        "group_size",
        is_kept,
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per distinct text, preserving all columns."""
    return exclude_documents(
        deduplicate_by_id(docs), find_exact_duplicates(docs).where(~col("kept"))
    )


def _digested(docs: DataFrame) -> DataFrame:
    normalised_df = select_texts(docs).select(
        "doc_id", ascii_lower(col("text")).cast("binary").alias("body")
    )
    return normalised_df.withColumn("digest", unhex(sha2("body", 256)))


def _deduplicate_batch(docs: DataFrame) -> DataFrame:
    """Deduplicate texts within a batch. With map-side aggregation, each task shuffles one row per distinct text."""
    bodies = collect_set("body")
    body = when(size(bodies) == 1, bodies[0]).otherwise(
        raise_error("Two texts share a SHA-256 digest")
    )
    aggregations = (
        body.alias("body"),
        F.max("doc_id").alias("doc_id"),
        count("*").alias("copies"),
    )
    return _digested(docs).groupBy("digest").agg(*aggregations)


def _group_by_block(entries: DataFrame, depth: int) -> GroupedData:
    digest_prefix = conv(F.hex(substring("digest", 1, 4)), 16, 10).cast("long")
    return entries.select(
        shiftright(digest_prefix, 32 - depth).alias("block"), "digest"
    ).groupBy("block")


def _to_filter_keys(digests: pd.DataFrame) -> np.ndarray:
    """Return the last 64 bits of each digest."""
    return np.frombuffer(b"".join(digests["digest"]), "<u8")[3::4]


def _probe_filters(digests: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    keys = _to_filter_keys(digests)
    candidates = (
        (snapshot, digest)
        for snapshot, filter_bytes in zip(filters["snapshot"], filters["filter"])
        for digest in digests["digest"][
            FuseFilter.from_bytes(filter_bytes).may_hold(keys)
        ]
    )
    return pd.DataFrame(candidates, columns=["snapshot", "digest"])

"""SimHash near-duplicate detection: documents are linked when their fingerprints have a small Hamming distance."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from xxhash import xxh64_intdigest

from gaugeline.llm.corpus import (
    select_texts_with_id,
    deduplicate_by_id,
    exclude_documents,
)
from gaugeline.llm.hamming import FINGERPRINT_BITS, find_similar_pairs
from gaugeline.llm.tasks import Columns, map_slices
from gaugeline.operators.components import connected_components
from gaugeline.operators.joins import join_salted_lookup
from gaugeline.storage.scratch import materialize

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 65_535


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id` and a 64-bit `fingerprint`, with each bit set if it is set in over half of the shingle hashes.

    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are hashed with XXH64. Repeated shingles count
    each time. A text shorter than `shingle_words` forms a single shingle; null or blank text has fingerprint zero.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        packed = b"".join(_compute_simhash(text, shingle_words) for text in texts)
        return {"doc_id": batch["doc_id"], "fingerprint": np.frombuffer(packed, "<i8")}

    return map_slices(
        select_texts_with_id(docs), fingerprint_batch, "doc_id long, fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are deduplicated before the search, so exact copies never generate pairs. Duplicate rows are
    preserved, rows with a null id are dropped, and empty input returns no rows.
    """
    fingerprints_df = materialize(compute_fingerprints(docs, shingle_words))
    aggregations = F.min("doc_id").alias("node"), count("*").alias("copies")
    distinct_df = materialize(fingerprints_df.groupBy("fingerprint").agg(*aggregations))
    links_df = find_similar_pairs(distinct_df, max_distance)
    components_df = connected_components(
        links_df.mapInArrow(
            lambda batches: map(_spanning_forest, batches), links_df.schema
        )
    )
    labelled_df = distinct_df.join(components_df, "node", "left")
    lookup_df = labelled_df.select(
        "fingerprint", "copies", coalesce("component", "node").alias("component_id")
    )
    return join_salted_lookup(
        fingerprints_df, materialize(lookup_df), ["fingerprint"], "copies"
    ).drop("copies")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each cluster of near duplicates, preserving all columns."""
    clusters_df = find_near_duplicates(docs, shingle_words, max_distance)
    return exclude_documents(
        deduplicate_by_id(docs),
        clusters_df.filter(col("doc_id") != col("component_id")),
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _spanning_forest(links: pa.RecordBatch) -> pa.RecordBatch:
    """Reduce the links to a forest with the same connectivity, since most links among near duplicates are redundant."""
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in links.columns]),
        return_inverse=True,
    )
    parent = np.arange(len(nodes))
    while np.ptp(roots := parent[endpoints].reshape(2, -1), axis=0).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    is_child = nodes != nodes[parent]
    return pa.record_batch({"node": nodes[is_child], "other": nodes[parent][is_child]})

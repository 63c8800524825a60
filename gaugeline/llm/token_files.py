"""Store token ids as Parquet list columns, laid out so a trainer can read a few documents or only their lengths.

A token dataset has two tables. `tokens` holds one row per document, sorted by `doc_id` within and across files,
in small row groups and pages; Parquet's page indexes let a filter on `doc_id` skip non-matching pages. `parts`
holds one row per file with its start offset: the total number of tokens in the preceding files.
"""

import json
import os
import zlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id
from tokenizers import Tokenizer

from gaugeline.llm.corpus import select_texts
from gaugeline.llm.tasks import (
    Columns,
    WorkerSingleton,
    map_batches,
    map_slices,
    offsets,
    slice_batches,
)
from gaugeline.llm.word_cache import WORD_END, WordCache
from gaugeline.session import session_settings
from gaugeline.storage.folders import escape_glob
from gaugeline.storage.scratch import materialize

SLICE_BYTES, CACHED_WORDS = 1 << 22, 1_000_000
TOKENS_SCHEMA = (
    "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
)
PARTS_SCHEMA = "part int, part_start long"
# Parquet writer options for each id encoding. With dictionaries disabled, the v2 writer uses delta encoding.
ENCODINGS = {
    "dictionary": {
        "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#ids.list.element": "true",
    },
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"},
}
# Spark reads 4,096 rows per batch by default, which takes hundreds of megabytes with thousands of ids per row.
SMALL_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "128"}


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_path: str | Path,
    eos_id: int,
    encoding: str = "dictionary",
    row_group_bytes: int = 16 << 20,
    page_bytes: int = 1 << 20,
    page_rows: int = 128,
) -> None:
    """Encode each full text without special tokens, append `eos_id`, and write a token dataset to a new `location`.

    Null or empty text yields only the EOS id. Duplicate rows are preserved, and rows with a null id sort
    first. Empty input produces a dataset that reads back empty.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = WorkerSingleton(spark, lambda: _build_encoder(tokenizer_json))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            ids = _append_eos(encoder.get().encode(batch["text"]), eos_id)
            doc_offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
            tokens_written = doc_offsets[-1]
            token_columns = {
                "start_in_part": doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": ids,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "part": batch["part"], **token_columns}
            )

    sorted_df = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    options = ENCODINGS[encoding] | {
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": page_bytes,
        "parquet.page.row.count.limit": page_rows,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": page_rows,
    }
    encoded_df = map_batches(
        sorted_df.withColumn("part", spark_partition_id()),
        encode_partition,
        TOKENS_SCHEMA,
    )
    encoded_df.write.options(**options).parquet(f"{location}/tokens")
    sizes_df = (
        _table(spark, location, "tokens", TOKENS_SCHEMA)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    sizes_df.select("part", part_start.alias("part_start")).write.parquet(
        f"{location}/parts"
    )


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    A query that does not select `ids` reads no token data. The broadcast table has only one row per writer task.
    """
    parts_df = broadcast(_table(spark, location, "parts", PARTS_SCHEMA))
    start = (col("part_start") + col("start_in_part")).alias("start")
    tokens_df = _table(spark, location, "tokens", TOKENS_SCHEMA)
    return tokens_df.join(parts_df, "part").select("doc_id", start, "n_tokens", "ids")


def compute_checksums(tokens_df: DataFrame) -> DataFrame:
    """Return `doc_id` and `start`, with `n_tokens` and `ids_crc32` computed from the ids as little-endian uint32."""

    def checksum_batch(batch: pa.RecordBatch) -> Columns:
        ids = batch["ids"].flatten().to_numpy().astype("<u4")
        doc_offsets = offsets(batch["ids"].value_lengths().to_numpy())
        checksums = np.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(doc_offsets)],
            np.int64,
        )
        return {
            "doc_id": batch["doc_id"],
            "start": batch["start"],
            "n_tokens": np.diff(doc_offsets),
            "ids_crc32": checksums,
        }

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    with session_settings(tokens_df.sparkSession, SMALL_BATCH_CONF):
        return materialize(
            map_slices(
                tokens_df.select("doc_id", "start", "ids"),
                checksum_batch,
                schema,
                by="ids",
            )
        )


def _table(spark: SparkSession, location: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(escape_glob(f"{location}/{name}"))


def _build_encoder(tokenizer_json: str) -> WordCache:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[str]) -> list[list[int]]:
        return [
            encoded.ids
            for encoded in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]

    return WordCache(
        encode_words, _splits_at_word_ends(json.loads(tokenizer_json)), CACHED_WORDS
    )


def _splits_at_word_ends(config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, whose pre-tokenizer regex splits at every `WORD_END`."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    added_tokens = config["added_tokens"]
    crosses_words = any(
        token["rstrip"] or token["single_word"] or WORD_END.search(token["content"])
        for token in added_tokens
    )
    return not (crosses_words or config["normalizer"] or config["model"].get("dropout"))


def _append_eos(ids: pa.ListArray, eos_id: int) -> pa.ListArray:
    doc_offsets = ids.offsets.to_numpy()
    shifted_offsets = doc_offsets + np.arange(len(doc_offsets), dtype=np.int32)
    return pa.ListArray.from_arrays(
        shifted_offsets, np.insert(ids.values.to_numpy(), doc_offsets[1:], eos_id)
    )

"""Corpus preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input tables. All but the last are
filters that preserve the input columns, regardless of their names. Null text is treated as empty, and empty input
produces empty output. Filtering is keyed on `doc_id`, so rows with a null `doc_id` pass every filter.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.llm import (
    decontamination,
    exact_dedup,
    language,
    sentence_pieces,
    simhash,
)
from gaugeline.llm.corpus import read_table
from gaugeline.llm.queries import PIECE_MODEL
from gaugeline.llm.word_cache import get_tokenizer_file
from gaugeline.storage.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on rows labeled with `lang`, and drop documents with no letters or an unknown language.

    If no row has a `lang`, there is no training data and only documents with no letters are dropped.
    """
    return language.drop_unidentified(docs, language.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the row with the largest `doc_id`."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` in each cluster of documents linked by a SimHash Hamming distance of at most 2."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table, verbatim or with different values."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, SentencePiece `token_ids`, `n_tokens`, and whether the ids round-trip to the text."""
    return sentence_pieces.encode(docs, get_tokenizer_file(PIECE_MODEL))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

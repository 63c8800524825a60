"""Named queries that run the corpus operators on a directory with `documents`, `labels` and `benchmark` tables.

Each query returns one row per document, with large operator outputs summarised as digests. Queries that can be
expressed in plain DuckDB SQL have an equivalent `.sql` file of the same name.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from gaugeline.llm import (
    decontamination,
    exact_dedup,
    language,
    line_dedup,
    quality,
    sentence_pieces,
    sharding,
    simhash,
    token_files,
)
from gaugeline.llm.corpus import assign_fold, read_table, select_texts
from gaugeline.llm.word_cache import get_tokenizer_file
from gaugeline.storage.scratch import new_location

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
NUM_SHARDS = 40
QUALITY_THRESHOLD = 0.3


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its cluster, linking at Hamming distance <= 2."""
    groups = simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the labels of four of five id folds and holding out the other."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(5) == 0
    model = quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    return sentence_pieces.encode(
        read_table(spark, data_dir, "documents"), get_tokenizer_file(PIECE_MODEL)
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 40 size-balanced shards, then read back each document's position, size and checksum."""
    location = new_location(spark, "shards")
    docs = select_texts(read_table(spark, data_dir, "documents"))
    sharding.write_shards(docs, location, NUM_SHARDS)
    stored = sharding.read_shards(spark, location, docs.schema).select(
        "record.*", "shard", "slot"
    )
    return stored.select(
        "doc_id",
        sharding.record_size(),
        crc32("text").alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text, ignoring ASCII case."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or with different values, and report the best match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    coverages = col("passages.coverage")
    best_match = get(
        "passages", (array_position(coverages, array_max(coverages)) - 1).cast("int")
    )
    match_columns = (
        best_match[name].alias(name) for name in ("item_id", "coverage", "as_written")
    )
    results = decontamination.find_contamination(docs, benchmark)
    return results.select(
        "doc_id", "contaminated", size("passages").alias("n_passages"), *match_columns
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's position, length and checksum."""
    location = new_location(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, location, get_tokenizer_file(BYTE_TOKENIZER), EOS_TOKEN_ID
    )
    return token_files.compute_checksums(token_files.read_token_files(spark, location))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two of three id folds and holding out the other."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(3) == 1
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents. Return line counts and a digest of the remaining text."""
    stripped = line_dedup.drop_common_lines(
        read_table(spark, data_dir, "documents"), min_length=20, min_documents=3
    )
    return stripped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def load_cross_check_sql() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*.sql"))
    }


def _filter_spans(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )

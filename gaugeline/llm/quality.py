"""Document quality scoring: the length-weighted mean probability that a line is good, according to a line-level CRF."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from gaugeline.llm.corpus import select_texts
from gaugeline.llm.line_crf import LineCrf
from gaugeline.llm.line_features import FEATURES, LineFeatures, extract_line_features
from gaugeline.llm.tasks import (
    Columns,
    to_list_array,
    map_slices,
    offsets,
    concat_ranges,
)

LINES_PER_CHUNK = 64
EXAMPLE_SCHEMA = "doc_id long, stretch long, good boolean, importance double, features array<float>, lengths array<long>"


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8_000
) -> LineCrf:
    """Fit a line CRF on the documents whose `quality` in `labels` is 1 (good) or 0 (bad).

    Training uses a hash-based sample of at most `max_examples` labelled documents, and from those at most
    `max_examples` chunks of up to 64 lines, so memory is bounded regardless of text size. Null labels are ignored, and
    a document with conflicting labels is treated as bad. With no training examples, every line scores 0.5.
    """
    doc_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    chunks = map_slices(
        select_texts(docs).join(broadcast(sampled_labels), "doc_id"),
        _build_training_chunks,
        EXAMPLE_SCHEMA,
    )
    sample = chunks.orderBy(xxhash64("doc_id", "stretch")).limit(max_examples).toArrow()
    features, lengths = (
        sample[name].combine_chunks() for name in ("features", "lengths")
    )
    lines = LineFeatures(
        features.flatten().to_numpy().reshape(-1, len(FEATURES)),
        lengths.flatten().to_numpy(),
        offsets(lengths.value_lengths().to_numpy()),
    )
    return LineCrf.fit(
        lines, sample["good"].to_numpy(), sample["importance"].to_numpy()
    )


def score_quality(docs: DataFrame, model: LineCrf) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and `line_scores` (the probability that each line is good) per row.

    Scores depend only on the row's full text. Null, empty and whitespace-only texts score 0. Duplicate rows and rows
    with a null id are scored like any other row.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        lines = extract_line_features(texts)
        marginals, scores = model.judge(lines)
        scores[[not text or text.isspace() for text in texts]] = 0
        return {
            "doc_id": batch["doc_id"],
            "score": scores,
            "line_scores": to_list_array(lines.bounds, marginals),
        }

    return map_slices(
        select_texts(docs),
        score_batch,
        "doc_id long, score double, line_scores array<double>",
    )


def _build_training_chunks(batch: pa.RecordBatch) -> Columns:
    """Split each text into chunks of lines that inherit its label, with `importance` weights that sum to 1 per text."""
    lines = extract_line_features(batch["text"].to_pylist())
    chunk_counts = -(-np.diff(lines.bounds) // LINES_PER_CHUNK)
    text_ids = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_ids = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    bounds = np.append(
        lines.bounds[text_ids] + chunk_ids * LINES_PER_CHUNK, lines.bounds[-1]
    )
    chunk_sizes = np.add.reduceat(lines.lengths, bounds[:-1])
    return {
        "doc_id": batch["doc_id"].take(text_ids),
        "stretch": chunk_ids,
        "good": batch["good"].take(text_ids),
        "importance": chunk_sizes / np.bincount(text_ids, chunk_sizes)[text_ids],
        "features": to_list_array(bounds * len(FEATURES), lines.features.ravel()),
        "lengths": to_list_array(bounds, lines.lengths),
    }

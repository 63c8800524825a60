"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Items and documents are split into token windows (n-grams), both verbatim and normalised by `templates`. A Bloom filter
of bounded size selects candidate passages that may share a window with an item. Each distinct passage is then
hash-joined to the item windows once, however many documents contain it. Windows aligned with an item must fill its
slots consistently: a value repeated in the item is also repeated in the passage, and distinct names stay distinct.

A slot-only window matches any list of numbers or names, so it is only looked up at alignments established by a window
that contains literal (`WORDING`) tokens.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_sort,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    expr,
    flatten,
    least,
    lit,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
)

from gaugeline.llm.characters import CharacterBuffer
from gaugeline.llm.corpus import (
    select_texts_with_id,
    text_or_empty,
    join_with_salting,
    exclude_documents,
)
from gaugeline.llm.tasks import (
    SLICE_SIZE,
    Columns,
    to_list_array,
    map_batches,
    map_slices,
    offsets,
    concat_ranges,
    slice_batches,
)
from gaugeline.llm.templates import NAME, WORDING, Tokens, tokenise, tokenise_chunks
from gaugeline.operators.joins import tiled_join
from gaugeline.storage.scratch import materialize

MIN_ITEM_TOKENS = 5
MAX_PASSAGE_GAP = 100
# Blocked Bloom filter of at most 32 MB. Each shift selects the part of a window's hash that indexes one bit to set.
FILTER_WORDS_PER_WINDOW = 4
MAX_FILTER_WORDS = 1 << 22
FILTER_SHIFTS = (34, 40, 46, 52, 58)
WINDOW_SCHEMA = "as_written boolean, window long, width int, position long, tokens long, slots array<long>, slot_places array<long>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return `doc_id`, `contaminated` and the `passages` that match the benchmark for each row, scanning its full text.

    The benchmark has `item_id` and `text` columns. A passage matches an item if shared windows cover at least
    `min_tokens` of the item's tokens or a `min_coverage` fraction of them. An item shorter than the window must match
    in full. To avoid chance matches, null items and items under five tokens never match, and the covered tokens must
    include half a window of literal tokens (at any positions) or else span the whole item and include at least one.

    Each passage has `start` and `end` offsets in code points, the number of matching `items`, and the best match's
    `item_id`, `coverage` and `as_written` (whether that coverage is verbatim). Ties go to the largest item id.
    Null texts and rows with a null id are never flagged, duplicate rows are preserved, and either table may be empty.
    """
    widths = range(min(MIN_ITEM_TOKENS, window), window + 1)
    item_windows = _extract_windows(
        benchmark.select("item_id", text_or_empty()).distinct(), "item_id", widths
    )
    item_windows = materialize(
        item_windows.filter(col("width") == least("tokens", lit(window)))
    )
    counts_by_width = dict(item_windows.groupBy("width").count().collect())
    widths = sorted(counts_by_width)
    window_filter = _build_window_filter(item_windows, sum(counts_by_width.values()))

    candidates = _find_candidate_passages(
        select_texts_with_id(docs), window_filter, widths
    )
    candidates = materialize(candidates.withColumn("passage", unhex(sha2("text", 256))))
    passage_windows = _extract_windows(
        candidates.select("passage", "text").distinct(), "passage", widths
    )
    coverage_df = _count_covered_tokens(passage_windows, item_windows).withColumn(
        "coverage", col("covered") / col("tokens")
    )
    matches = coverage_df.filter(
        (col("covered") >= min_tokens) | (col("coverage") >= min_coverage)
    )
    best_match = F.max(struct("coverage", "as_written", "item_id")).alias("best")
    passage_matches = matches.groupBy("passage").agg(
        best_match, count_distinct(struct("item_id")).alias("items")
    )

    matched_df = join_with_salting(candidates.drop("text"), passage_matches, "passage")
    passage = struct(
        "start", "end", "items", "best.item_id", "best.coverage", "best.as_written"
    )
    passages_by_doc = matched_df.groupBy("doc_id").agg(
        array_sort(collect_set(passage)).alias("passages")
    )
    joined_df = docs.select(col("doc_id").cast("long")).join(
        passages_by_doc, "doc_id", "left"
    )
    is_contaminated = col("passages").isNotNull().alias("contaminated")
    return joined_df.select(
        "doc_id", is_contaminated, coalesce("passages", array()).alias("passages")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark).filter("contaminated")
    )


def _extract_windows(df: DataFrame, key: str, widths: Sequence[int]) -> DataFrame:
    """Return one row per window of each text, with its `position`, slot values and the text's length in `tokens`."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_SIZE):
            for as_written, tokens in zip(
                (True, False), tokenise(CharacterBuffer(batch["text"].to_pylist()))
            ):
                token_offsets = offsets(
                    np.bincount(tokens.owners, minlength=len(batch))
                )
                positions = np.arange(len(tokens.owners)) - token_offsets[tokens.owners]
                for width, window_starts, hashes in tokens.windows(widths):
                    row_indices = tokens.owners[window_starts]
                    columns = {
                        key: batch[key].take(row_indices),
                        "as_written": np.full(len(window_starts), as_written),
                        "window": hashes.view(np.int64),
                        "width": np.full(len(window_starts), width, np.int32),
                        "position": positions[window_starts],
                        "tokens": np.diff(token_offsets)[row_indices],
                        **_hash_slots(tokens, positions, window_starts, width),
                    }
                    yield pa.record_batch(columns)

    return map_batches(
        df,
        generate_windows,
        f"{key} {df.schema[key].dataType.simpleString()}, {WINDOW_SCHEMA}",
    )


def _hash_slots(
    tokens: Tokens, positions: np.ndarray, window_starts: np.ndarray, width: int
) -> Columns:
    """Return the hashes and positions of each window's slot values. Name hashes are odd and all others are even."""
    is_slot = tokens.types != WORDING
    slot_hashes = ((tokens.values << 1) | (tokens.types == NAME))[is_slot].view(
        np.int64
    )
    slot_offsets = offsets(is_slot)
    counts = slot_offsets[window_starts + width] - slot_offsets[window_starts]
    bounds = offsets(counts)
    indices = concat_ranges(slot_offsets[window_starts], counts)
    return {
        "slots": to_list_array(bounds, slot_hashes[indices]),
        "slot_places": to_list_array(bounds, positions[is_slot][indices]),
    }


def _build_window_filter(windows: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter of window hashes. An oversized benchmark adds false positives but never false negatives."""
    words = np.zeros(
        min(1 << (FILTER_WORDS_PER_WINDOW * count).bit_length(), MAX_FILTER_WORDS),
        np.int64,
    )
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(window, {shift}) & 63))"
            for shift in FILTER_SHIFTS
        )
    )
    indices, values = (
        windows.groupBy(col("window").bitwiseAND(len(words) - 1))
        .agg(bit_or(bits))
        .toArrow()
        .columns
    )
    words[indices.to_numpy()] = values.to_numpy()
    return words.view(np.uint64)


def _probe_window_filter(hashes: np.ndarray, window_filter: np.ndarray) -> np.ndarray:
    words = window_filter[hashes.view(np.int64) & (len(window_filter) - 1)]
    indices = np.flatnonzero(words)
    for shift in FILTER_SHIFTS:
        indices = indices[
            (words[indices] >> ((hashes[indices] >> shift) & 63)) & 1 == 1
        ]
    return indices


def _find_candidate_passages(
    docs: DataFrame, window_filter: np.ndarray, widths: Sequence[int]
) -> DataFrame:
    """Merge nearby windows that pass the filter into passages, keeping those where a window has a literal token."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(window_filter)

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        buffer = CharacterBuffer(batch["text"].to_pylist())
        spans = [np.empty((2, 0), np.int64)]
        anchors = [np.empty(0, np.int64)]
        for tokens in tokenise_chunks(buffer, max(widths, default=1)):
            for width, window_starts, hashes in tokens.windows(widths):
                hits = window_starts[
                    _probe_window_filter(hashes, broadcast_filter.value)
                ]
                spans.append(
                    np.array([tokens.starts[hits], tokens.ends[hits + width - 1]])
                )
                has_literal = np.any(
                    [tokens.types[hits + i] == WORDING for i in range(width)], axis=0
                )
                anchors.append(tokens.starts[hits[has_literal]])
        starts, ends = np.sort(np.hstack(spans), axis=1)
        row_indices = buffer.owners(starts)
        is_new_passage = np.ones(len(starts), bool)
        is_new_passage[1:] = (starts[1:] > ends[:-1] + MAX_PASSAGE_GAP) | (
            row_indices[1:] != row_indices[:-1]
        )
        starts, ends, row_indices = (
            starts[is_new_passage],
            ends[np.roll(is_new_passage, -1)],
            row_indices[is_new_passage],
        )
        anchored = np.unique(
            np.searchsorted(starts, np.concatenate(anchors), side="right") - 1
        )
        starts, ends, row_indices = (
            starts[anchored],
            ends[anchored],
            row_indices[anchored],
        )
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": starts - buffer.text_starts[row_indices],
            "end": ends - buffer.text_starts[row_indices],
            "text": pa.array(
                [buffer.joined[start:end] for start, end in zip(starts, ends)],
                pa.string(),
            ),
        }

    return map_slices(
        docs, extract_passages, "doc_id long, start long, end long, text string"
    )


def _count_covered_tokens(
    passage_windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Count the item tokens `covered` by slot-consistent windows, per passage, item and mode (verbatim or template)."""
    join_key = xxhash64("as_written", "window", "width").alias("key")
    item = struct("item_id", "position", "tokens", "slots", "slot_places").alias("item")
    has_literal = size("slots") < col("width")
    keyed_windows = materialize(
        passage_windows.select(
            join_key, "passage", "as_written", "width", "position", "slots"
        )
    )
    hits = tiled_join(
        keyed_windows.filter(has_literal),
        item_windows.filter(has_literal).select(join_key, item),
        "key",
    )
    slot_only_windows = item_windows.filter(~has_literal).select(join_key, item)
    if not slot_only_windows.isEmpty():
        hits = hits.unionByName(
            _find_aligned_pairs(
                hits, keyed_windows.filter(~has_literal), slot_only_windows
            )
        )

    position = col("item.position")
    token_positions = sequence(position, position + col("width") - 1)
    slot_bindings = arrays_zip(
        col("item.slots").alias("asked"), col("slots").alias("given")
    )
    alignments = hits.groupBy(
        "passage", "as_written", "width", "item.item_id", "item.tokens", _shift()
    ).agg(
        _collect_union(token_positions).alias("places"),
        _collect_union(array_except(token_positions, "item.slot_places")).alias(
            "wording"
        ),
        _collect_union(slot_bindings).alias("fillings"),
    )
    name_bindings = F.filter("fillings", lambda binding: binding["asked"] % 2 != 0)
    consistent_df = alignments.filter(
        _all_distinct(col("fillings.asked")) & _all_distinct(name_bindings["given"])
    )
    pairs = consistent_df.groupBy(
        "passage", "as_written", "width", "item_id", "tokens"
    ).agg(
        size(_collect_union(col("places"))).alias("covered"),
        size(_collect_union(col("wording"))).alias("wording"),
    )
    is_significant = (2 * col("wording") >= col("width")) | (
        col("covered") == col("tokens")
    )
    return pairs.filter(is_significant).drop("width", "wording")


def _find_aligned_pairs(
    hits: DataFrame, passage_windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Return the matching passage and item windows that lie on an alignment already established by `hits`."""
    item_key = xxhash64("item.item_id", "item.tokens").alias("owner")
    alignments = materialize(
        hits.filter(~col("as_written")).select(item_key, "passage", _shift()).distinct()
    )
    expected_windows = tiled_join(
        alignments, item_windows.select(item_key, "key", "item"), "owner"
    )
    position = (col("item.position") + col("shift")).alias("position")
    return expected_windows.select("key", "passage", position, "item").join(
        passage_windows, ["key", "passage", "position"]
    )


def _shift() -> Column:
    return (col("position") - col("item.position")).alias("shift")


def _collect_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_list(arrays)))


def _all_distinct(values: Column) -> Column:
    return size(array_distinct(values)) == size(values)

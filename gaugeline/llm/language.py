"""Word-based language identification with character n-gram backoff (based on Jauhiainen et al., 2016).

A word is a lowercased run of letters and marks. An in-vocabulary word is scored by its log frequency in each language.
An out-of-vocabulary word is scored by the mean log frequency of its known n-grams, using the longest n with a match.
If a known word or n-gram never occurs in a language, that language gets a floor score below every observed frequency.
A text's score is the sum of its word scores.

The model is never pruned. Every task loads the most frequent entries (the head). The remaining entries (the tail) stay
in a DataFrame, and a join fetches the rows that each block of texts needs.
"""

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    log,
    monotonically_increasing_id,
    rint,
    size,
    struct,
    when,
)

from gaugeline.llm.characters import CharacterBuffer, SpanHasher, lower_point, find_runs
from gaugeline.llm.corpus import select_texts, text_or_empty, exclude_documents
from gaugeline.llm.tasks import (
    Columns,
    WorkerSingleton,
    to_list_array,
    map_batches,
    map_slices,
    offsets,
    concat_ranges,
    slice_batches,
)
from gaugeline.storage.scratch import materialize

UNDETERMINED = "und"
WHOLE_WORD = 0
BACKOFF_ORDER = (WHOLE_WORD, 4, 3, 2, 1)
FLOOR_MARGIN = 2.0
MAX_LANGUAGES = 2_000
COUNT_BATCH_BYTES = 1 << 22
COUNT_BATCH_SIZE = 1 << 19
LOOKUP_BATCH_SIZE = 1 << 17
# Rounding scores to this step makes their sums order-independent, so ties are preserved wherever words are scored.
SCORE_STEP = 2.0**-36
PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double"
# A prediction is final once `pending` is empty. Until then, `sums` holds the totals of the words scored so far.
PARTIAL_SCORES_SCHEMA = f"{PREDICTION_SCHEMA}, block long, has_letter boolean, sums array<double>, pending string"


@dataclass(frozen=True)
class LanguageModel:
    """A sparse matrix with one row per known word or n-gram, holding its gain (score above the floor) per language.

    The arrays store the head. `rest` stores the tail as `key`, `length` and `cells` columns, and `rest_lengths` is the
    set of its distinct `length` values.
    """

    languages: list[str]
    keys: pd.Index
    bounds: np.ndarray
    language_numbers: np.ndarray
    gains: np.ndarray
    rest: DataFrame | None = None
    rest_lengths: frozenset[int] = frozenset()

    @classmethod
    def of_rows(cls, languages: list[str], rows: pa.Table) -> "LanguageModel":
        """Build an in-memory model from a table of `key` and `cells`, deduplicating by key."""
        rows = rows.filter(~pd.Index(rows["key"].to_numpy()).duplicated())
        row_sizes, language_ids, gains = _unpack_sparse_rows(
            rows["cells"].combine_chunks()
        )
        return cls(
            languages,
            pd.Index(rows["key"].to_numpy()),
            offsets(row_sizes),
            language_ids,
            gains,
        )

    @property
    def width(self) -> int:
        """The number of scores per word: one per language, and at least one."""
        return max(len(self.languages), 1)

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and confidence for each text. Runs a Spark job if the model has a tail."""
        if self.rest_lengths:
            docs = self.rest.sparkSession.createDataFrame(
                list(enumerate(texts)), "doc_id long, text string"
            )
            predictions = identify_languages(docs, self).toArrow().sort_by("doc_id")
            return predictions["lang_pred"].to_numpy(), predictions["score"].to_numpy()
        sums = sum(
            self.sums(_Words(chunk), len(texts))[0]
            for chunk in CharacterBuffer(texts).stretches()
        )
        return self.verdicts(sums, _has_letter(texts))

    def verdicts(
        self, sums: np.ndarray, has_letter: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and confidence for each column of a `_sum_scores_per_text` result."""
        totals = sums[:-2]
        scored_counts = sums[-2]
        word_counts = np.maximum(sums[-1], 1)
        # Words in a text are not independent, so evidence is assumed to grow with the square root of the word count.
        confidence = 1 / np.exp(
            (totals - totals.max(axis=0)) / np.sqrt(word_counts)
        ).sum(axis=0)
        confidence *= scored_counts / word_counts
        labels = np.array(self.languages or [UNDETERMINED], object)[
            totals.argmax(axis=0)
        ]
        return np.where(has_letter, labels, UNDETERMINED), confidence * has_letter

    def head_sums(
        self, keys: np.ndarray, group_ids: np.ndarray, num_groups: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in the head. Return a column per group (summed gains, then hit count) and a mask of misses."""
        rows = self.keys.get_indexer(keys)
        is_missing = rows < 0
        rows = rows[~is_missing]
        group_ids = group_ids[~is_missing]
        row_sizes = self.bounds[rows + 1] - self.bounds[rows]
        entries = concat_ranges(self.bounds[rows], row_sizes)
        bins = self.language_numbers[entries] * num_groups + group_ids.repeat(row_sizes)
        sums = np.bincount(bins, self.gains[entries], self.width * num_groups).reshape(
            self.width, num_groups
        )
        return (
            np.vstack(
                [sums, np.bincount(group_ids, minlength=num_groups)], dtype=float
            ),
            is_missing,
        )

    def sums(
        self,
        words: "_Words",
        num_texts: int,
        fetched: "LanguageModel | None" = None,
        unfetched_lengths: Collection[int] = (),
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score words using the head and the `fetched` tail rows. Return per-text sums and unresolved word indices.

        The sums have the layout of `_sum_scores_per_text`. A word is unresolved if it needs a key that is missing from
        the head and whose length is in `unfetched_lengths`.
        """
        vocab_ids, unique_indices = words.distinct()
        scores = np.zeros((self.width, len(unique_indices)))
        remaining = np.arange(len(unique_indices))
        is_resolved = np.ones(len(unique_indices), bool)
        for length in BACKOFF_ORDER:
            keys, positions = words.keys(length, unique_indices[remaining])
            sums, is_missing = self.head_sums(keys, positions, len(remaining))
            if length in unfetched_lengths:
                is_resolved[remaining[positions[is_missing]]] = False
            elif fetched:
                sums += fetched.head_sums(
                    keys[is_missing], positions[is_missing], len(remaining)
                )[0]
            scores[:, remaining] = _mean_gains(sums)
            remaining = remaining[(sums[-1] == 0) & is_resolved[remaining]]
        mask = is_resolved[vocab_ids]
        return _sum_scores_per_text(
            scores, vocab_ids[mask], words.owners[mask], num_texts
        ), np.flatnonzero(~mask)


def fit_language_model(docs: DataFrame, max_entries: int = 1_000_000) -> LanguageModel:
    """Fit an unpruned model by counting the words and n-grams of every `text` with a non-null `lang`.

    `max_entries` caps the size of the head, which every task loads, and does not affect predictions. N-grams use up to
    half of that budget and words use the remainder. Duplicate rows are counted each time they occur.
    """
    labelled = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), text_or_empty()
    )
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, length int, key long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "length", "key").agg(
            F.sum("count").alias("count")
        )
    )
    totals = counts.groupBy("lang", "length").agg(
        F.sum("count").alias("total"), F.min("count").alias("rarest")
    )
    totals = materialize(totals)
    languages = sorted(
        row["lang"] for row in totals.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has over {MAX_LANGUAGES} different values")
    rows = materialize(_build_sparse_rows(counts, totals, languages))

    is_word = col("length") == WHOLE_WORD
    ngram_cutoff, ngram_entries = _find_head_cutoff(
        rows.where(~is_word), max_entries // 2
    )
    word_cutoff, _ = _find_head_cutoff(rows.where(is_word), max_entries - ngram_entries)
    in_head = col("count") > when(is_word, word_cutoff).otherwise(ngram_cutoff)
    head = rows.where(in_head).select("key", "cells").toArrow()
    tail = rows.where(~in_head).drop("count")
    tail_lengths = frozenset(
        row["length"] for row in tail.select("length").distinct().collect()
    )
    return replace(
        LanguageModel.of_rows(languages, head), rest=tail, rest_lengths=tail_lengths
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` from 0 to 1 for each row, based only on that row's full text.

    The score is the language's posterior probability times the fraction of words with a known word or n-gram match.
    Null texts and texts without letters get `und` with score 0, as do all texts if the model is empty. Ties go to the
    language that sorts first. Duplicate rows and rows with a null id are scored like any other row.
    """
    head = replace(model, rest=None)
    shared_head = WorkerSingleton(docs.sparkSession, lambda: head)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        labels, scores = shared_head.get().predict(batch["text"].to_pylist())
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": pa.array(labels, pa.string()),
            "score": scores,
        }

    def score_with_head(batch: pa.RecordBatch) -> Columns:
        local_head = shared_head.get()
        texts = batch["text"].to_pylist()
        return _build_partial_scores(
            local_head,
            batch,
            _has_letter(texts),
            *_score_texts(local_head, texts, None, local_head.rest_lengths),
        )

    if not model.rest_lengths:
        return map_slices(select_texts(docs), predict_batch, PREDICTION_SCHEMA)
    partial_scores = map_slices(
        select_texts(docs).withColumn("block", monotonically_increasing_id()),
        score_with_head,
        PARTIAL_SCORES_SCHEMA,
    )
    finished, is_finished = [], col("pending") == ""
    # Look up whole words first, since only words missing from both the head and the tail need n-gram backoff.
    for lengths in (BACKOFF_ORDER[:1], BACKOFF_ORDER[1:]):
        if model.rest_lengths.intersection(lengths):
            partial_scores = materialize(partial_scores)
            finished.append(partial_scores.where(is_finished))
            partial_scores = _score_with_tail(
                partial_scores.where(~is_finished), model.rest, lengths, shared_head
            )
    return reduce(DataFrame.union, finished, partial_scores).select(
        "doc_id", "lang_pred", "score"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep the rows whose language is identified with a score of at least `min_score`, preserving all columns.

    An empty model drops only texts without letters, so that it does not filter out the entire corpus.
    """
    if not model.languages:
        return exclude_documents(
            docs, select_texts(docs).where(~col("text").rlike(r"\p{L}"))
        )
    is_rejected = (col("lang_pred") == UNDETERMINED) | (col("score") < min_score)
    return exclude_documents(docs, identify_languages(docs, model).where(is_rejected))


class _Words:
    """The words in a batch of texts. Separators become spaces, which pad each word at both ends for n-grams."""

    def __init__(self, characters: CharacterBuffer):
        self._letters = characters.mapped(_letter_or_space, np.uint32)
        self._starts, self._ends = find_runs(self._letters != ord(" "))
        self._hashes = SpanHasher(self._letters)
        self.owners = characters.owners(self._starts)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary id of each word, and the index of one occurrence of each distinct word."""
        vocab_ids, unique_keys = pd.factorize(self.keys(WHOLE_WORD)[0])
        unique_indices = np.empty(len(unique_keys), np.intp)
        unique_indices[vocab_ids] = np.arange(len(vocab_ids))
        return vocab_ids, unique_indices

    def spelled(self, indices: np.ndarray) -> tuple[str, np.ndarray]:
        """Return the selected words as one string, each with a trailing space, and their lengths including it."""
        sizes = self._ends[indices] - self._starts[indices] + 1
        return (
            self._letters[concat_ranges(self._starts[indices], sizes)]
            .tobytes()
            .decode("utf-32-le"),
            sizes,
        )

    def keys(
        self, length: int, indices: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash the selected words or their n-grams. Return the hashes and each one's word position in `indices`."""
        starts = self._starts[indices]
        ends = self._ends[indices]
        positions = np.arange(len(starts))
        if length != WHOLE_WORD:
            ngram_counts = np.maximum(ends - starts + 3 - length, 0)
            starts = concat_ranges(starts - 1, ngram_counts)
            positions = positions.repeat(ngram_counts)
            ends = starts + length
        if length == 1:
            is_letter = self._hashes.of(starts, ends) != self._hashes.of(
                np.array([0]), np.array([1])
            )
            starts = starts[is_letter]
            ends = ends[is_letter]
            positions = positions[is_letter]
        return self._hashes.of(starts, ends).view(np.int64) ^ length, positions


def _letter_or_space(character: str) -> int:
    return (
        lower_point(character)
        if unicodedata.category(character)[0] in "LM"
        else ord(" ")
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word and n-gram counts. Whitespace tokens are pre-aggregated so each is processed only once."""
    for batch in slice_batches(batches, "text", COUNT_BATCH_BYTES):
        for lang in batch["lang"].unique():
            tokens = pc.ascii_split_whitespace(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ).flatten()
            token_counts = pa.RecordBatch.from_struct_array(tokens.value_counts())
            for token_batch in slice_batches(
                [token_counts], "values", COUNT_BATCH_SIZE
            ):
                words = _Words(CharacterBuffer(token_batch["values"].to_pylist()))
                weights = token_batch["counts"].to_numpy()[words.owners]
                for length in BACKOFF_ORDER:
                    keys, positions = words.keys(length)
                    key_ids, keys = pd.factorize(keys)
                    key_counts = np.bincount(key_ids, weights[positions]).astype(
                        np.int64
                    )
                    group = {
                        "lang": pa.repeat(lang, len(keys)),
                        "length": np.full(len(keys), length, np.int32),
                    }
                    yield pa.record_batch(group | {"key": keys, "count": key_counts})


def _build_sparse_rows(
    counts: DataFrame, totals: DataFrame, languages: list[str]
) -> DataFrame:
    """Build a row per word or n-gram with its total `count` and its (language id, gain) pairs as `cells`."""
    language_ids = counts.sparkSession.createDataFrame(
        list(enumerate(languages)), "cell int, lang string"
    )
    floor = (
        F.min(log(col("rarest") / col("total"))).over(Window.partitionBy("length"))
        - FLOOR_MARGIN
    )
    stats = broadcast(totals.withColumn("floor", floor).join(language_ids, "lang"))
    gain = (
        rint((log(col("count") / col("total")) - col("floor")) / SCORE_STEP)
        * SCORE_STEP
    )
    cells = collect_list(struct("cell", gain.alias("value"))).alias("cells")
    return (
        counts.join(stats, ["lang", "length"])
        .groupBy("length", "key")
        .agg(F.sum("count").alias("count"), cells)
    )


def _find_head_cutoff(rows: DataFrame, capacity: int) -> tuple[int, int]:
    """Return the lowest count cutoff that leaves at most `capacity` entries above it, and that number of entries.

    Uses a histogram of entries by count, which is much cheaper to sort than the entries themselves.
    """
    histogram = (
        rows.groupBy("count")
        .agg(F.sum(size("cells")))
        .orderBy(desc("count"))
        .limit(capacity + 1)
    )
    counts, entries = (column.to_numpy() for column in histogram.toArrow().columns)
    fits = entries.cumsum() <= capacity
    return int(counts[~fits].max(initial=0)), int(entries[fits].sum())


def _has_letter(texts: list[str]) -> np.ndarray:
    return np.array([any(map(str.isalpha, text)) for text in texts])


def _mean_gains(sums: np.ndarray) -> np.ndarray:
    """Divide the summed gains by the key counts in the last row, rounding to a multiple of `SCORE_STEP`."""
    return np.rint(sums[:-1] / np.maximum(sums[-1], 1) / SCORE_STEP) * SCORE_STEP


def _sum_scores_per_text(
    scores: np.ndarray, vocab_ids: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return a column per text: its score in each language, its number of scored words, and its total word count."""
    rows = (*scores, scores.any(axis=0), np.ones(scores.shape[1]))
    return np.array(
        [np.bincount(text_ids, row[vocab_ids], num_texts) for row in rows], float
    )


def _score_texts(
    head: LanguageModel,
    texts: list[str],
    fetched: LanguageModel | None,
    unfetched_lengths: Collection[int],
) -> tuple[np.ndarray, list[str]]:
    """Return the `LanguageModel.sums` totals for the texts, and a string of each text's unresolved words."""
    sums, pending_sizes, pending_parts = 0, 0, []
    for words in map(_Words, CharacterBuffer(texts).stretches()):
        chunk_sums, pending_indices = head.sums(
            words, len(texts), fetched, unfetched_lengths
        )
        part, word_sizes = words.spelled(pending_indices)
        sums += chunk_sums
        pending_sizes += np.bincount(
            words.owners[pending_indices], word_sizes, len(texts)
        ).astype(np.int64)
        pending_parts.append(part)
    joined = "".join(pending_parts)
    return sums, [joined[start:end] for start, end in pairwise(offsets(pending_sizes))]


def _build_partial_scores(
    head: LanguageModel,
    block: pa.RecordBatch | pa.Table,
    has_letter: np.ndarray,
    sums: np.ndarray,
    pending: list[str],
) -> Columns:
    """Build the `PARTIAL_SCORES_SCHEMA` columns for a block of texts. All rows get the first row's `block` id."""
    labels, scores = head.verdicts(sums, has_letter)
    is_pending = np.array(list(map(bool, pending)))
    return {
        "doc_id": block["doc_id"],
        "lang_pred": pa.array(labels, pa.string()),
        "score": scores,
        "block": pa.repeat(block["block"][0], len(block)),
        "has_letter": has_letter,
        "sums": to_list_array(
            offsets(is_pending * len(sums)), sums.T[is_pending].ravel()
        ),
        "pending": pa.array(pending, pa.string()),
    }


def _score_with_tail(
    partial_scores: DataFrame,
    tail: DataFrame,
    lengths: tuple[int, ...],
    shared_head: WorkerSingleton[LanguageModel],
) -> DataFrame:
    """Update the materialized partial scores by looking up pending words in the tail rows of the given lengths.

    The join takes only lookup keys and returns only sparse model rows; all scoring is colocated with the texts.
    Keys are deduplicated per block (a slice of the input), so a word that occurs in every text does not skew the join.
    """

    def generate_lookup_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "pending", LOOKUP_BATCH_SIZE):
            for words in map(
                _Words, CharacterBuffer(batch["pending"].to_pylist()).stretches()
            ):
                yield from _emit_lookup_keys(
                    shared_head.get(),
                    words,
                    batch["block"].to_numpy()[words.owners],
                    lengths,
                )

    def score_block(block: pa.Table, rows: pa.Table) -> pa.Table:
        head = shared_head.get()
        fetched = LanguageModel.of_rows(head.languages, rows)
        unfetched_lengths = head.rest_lengths - {WHOLE_WORD, *lengths}
        sums, pending = _score_texts(
            head, block["pending"].to_pylist(), fetched, unfetched_lengths
        )
        sums += pc.list_flatten(block["sums"]).to_numpy().reshape(len(block), -1).T
        return pa.table(
            dict(
                _build_partial_scores(
                    head, block, block["has_letter"].to_numpy(), sums, pending
                )
            )
        )

    lookup_keys = map_batches(
        partial_scores.select("block", "pending"),
        generate_lookup_keys,
        "asker long, key long",
    )
    rows = lookup_keys.join(
        tail.where(col("length").isin(*lengths)).select("key", "cells").hint("merge"),
        "key",
    )
    blocks = partial_scores.drop("lang_pred", "score").groupBy("block")
    return blocks.cogroup(rows.groupBy("asker")).applyInArrow(
        score_block, PARTIAL_SCORES_SCHEMA
    )


def _emit_lookup_keys(
    head: LanguageModel, words: _Words, block_ids: np.ndarray, lengths: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct tail lookup keys. A word's backoff stops at the first length with a head match."""
    remaining = np.flatnonzero(
        ~pd.DataFrame(
            {"asker": block_ids, "key": words.keys(WHOLE_WORD)[0]}
        ).duplicated()
    )
    for length in lengths:
        keys, positions = words.keys(length, remaining)
        is_missing = head.keys.get_indexer(keys) < 0
        if length in head.rest_lengths:
            lookups = pd.DataFrame(
                {"asker": block_ids[remaining[positions]], "key": keys}
            )[is_missing].drop_duplicates()
            yield pa.record_batch(
                {name: column.to_numpy() for name, column in lookups.items()}
            )
        remaining = np.delete(remaining, positions[~is_missing])


def _unpack_sparse_rows(
    rows: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the size of each sparse row, followed by the flattened column indices and values."""
    indices, values = rows.flatten().flatten()
    return (
        rows.value_lengths().fill_null(0).to_numpy(),
        indices.to_numpy().astype(np.intp),
        values.to_numpy(),
    )

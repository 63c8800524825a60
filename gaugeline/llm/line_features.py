"""Language-agnostic line quality features based on length, character classes and repetition."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pandas as pd

from gaugeline.llm.characters import CharacterBuffer, SpanHasher, lower_point, find_runs
from gaugeline.llm.tasks import offsets

SPACE, LETTER, CAPITAL, DIGIT, STOP, PAUSE, SYMBOL = KINDS = range(7)
# Sentence-ending punctuation and mid-sentence punctuation, respectively.
STOPS = ".!?…。！？।؟"
PAUSES = ",;:'\"()-–—‘’“”«»¿¡、，；："
FEATURES = (
    *(
        f"{kind} share"
        for kind in ("space", "letter", "capital", "digit", "stop", "pause", "symbol")
    ),
    "log length",
    "log word length",
    "ends a sentence",
    "share of words that repeat the word before",
    "share of words that end a triple which the document had before",
)


class LineFeatures(NamedTuple):
    """Per-line features for a batch of texts. Lengths include the line feed; text n spans lines `bounds[n:n + 2]`."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def extract_line_features(texts: list[str]) -> LineFeatures:
    bounds = offsets([text.count("\n") + 1 for text in texts])
    char_counts, word_counts, ends_sentence, word_hashes = _compute_line_stats(
        CharacterBuffer(texts), bounds[-1]
    )
    lengths = char_counts.sum(axis=1)
    word_line_ids = np.repeat(np.arange(len(lengths)), word_counts)
    word_hashes += np.repeat(
        np.arange(len(texts), dtype=np.uint64),
        np.add.reduceat(word_counts, bounds[:-1]),
    )

    inv_word_counts = 1 / np.maximum(word_counts, 1)
    columns = [
        char_counts / lengths[:, None],
        np.log(lengths),
        np.log1p((lengths - char_counts[:, SPACE]) * inv_word_counts),
        ends_sentence,
        *(
            np.bincount(word_line_ids[indices], minlength=len(lengths))
            * inv_word_counts
            for indices in _find_repeated_words(word_hashes)
        ),
    ]
    return LineFeatures(
        np.column_stack([column.astype(np.float32) for column in columns]),
        lengths,
        bounds,
    )


def _compute_line_stats(
    characters: CharacterBuffer, num_lines: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return per-line character class counts, word counts and sentence-end flags, followed by all word hashes."""
    char_counts = np.zeros((num_lines, len(KINDS)), np.int32)
    word_counts = np.zeros(num_lines, np.int64)
    ends_sentence = np.zeros(num_lines, bool)
    word_hashes, current_line = [], 0
    for chunk in characters.stretches():
        char_classes = chunk.mapped(_classify_character, np.uint8)
        line_breaks = np.flatnonzero(chunk.points == ord("\n"))
        line_ids = current_line + np.arange(len(line_breaks) - 1)
        bins = (
            np.repeat(np.arange(len(line_ids)) * len(KINDS), np.diff(line_breaks))
            + char_classes[1:]
        )
        char_counts[line_ids] += np.bincount(
            bins, minlength=len(line_ids) * len(KINDS)
        ).reshape(-1, len(KINDS))
        # The line feed after a non-final chunk is padding, not text: its last line continues in the next chunk.
        current_line = line_ids[-1]
        char_counts[current_line, SPACE] -= not chunk.is_last

        starts, ends = find_runs(char_classes != SPACE)
        num_words = np.diff(np.searchsorted(starts, line_breaks))
        word_counts[line_ids] += num_words
        ends_sentence[line_ids[num_words > 0]] = (
            char_classes[ends[np.cumsum(num_words)[num_words > 0] - 1] - 1] == STOP
        )
        word_hashes.append(
            SpanHasher(chunk.mapped(lower_point, np.uint32)).of(starts, ends)
        )
    return char_counts, word_counts, ends_sentence, np.concatenate(word_hashes)


def _find_repeated_words(word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of words that repeat the previous word, and of words that end a previously seen trigram."""
    trigram_starts = np.arange(max(len(word_hashes) - 2, 0))
    is_duplicate = pd.Series(
        SpanHasher(word_hashes).of(trigram_starts, trigram_starts + 3)
    ).duplicated()
    return (
        np.flatnonzero(word_hashes[1:] == word_hashes[:-1]) + 1,
        np.flatnonzero(is_duplicate) + 2,
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    if character in STOPS or character in PAUSES:
        return STOP if character in STOPS else PAUSE
    if character.isupper():
        return CAPITAL
    return {"L": LETTER, "M": LETTER, "N": DIGIT}.get(
        unicodedata.category(character)[0], SYMBOL
    )

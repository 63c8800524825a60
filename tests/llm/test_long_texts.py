"""Chunked text processing must not change results and must keep task memory proportional to the text size."""

import tracemalloc

import numpy as np
import pytest

from gaugeline.llm import characters, language
from gaugeline.llm.characters import CharacterBuffer, SpanHasher
from gaugeline.llm.line_crf import ChainBatch, LineCrf
from gaugeline.llm.line_features import FEATURES, extract_line_features
from gaugeline.llm.templates import tokenise, tokenise_chunks
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose

OTHER_SYLLABLES = "sch ung ei ta ö ber"
# Synthetic text: runs of names and numbers that each collapse into one template slot, and a long gap with no tokens.
LONG_SLOTS_TEXT = f"so Mary Ann Lee buys twenty one thousand kg of {'1 2,5 ' * 40}pears {'. ' * 90} from Tom and sells them all"
TEXTS = [
    *((text or "")[:3000] for text in EDGE_CASE_TEXTS),
    LONG_SLOTS_TEXT,
    prose(1, 90, OTHER_SYLLABLES),
    " end \n",
]
WINDOW_WIDTHS = (5, 8)
CRF = LineCrf(
    np.full(len(FEATURES), 0.2),
    np.full(len(FEATURES), 2.0),
    np.sin(np.arange(3 * len(FEATURES) + 1)),
    0.7,
)

parametrize_chunk_sizes = pytest.mark.parametrize("size", [1, 7, 100])


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, prose(2, 200), "aa"), (2, prose(3, 200, OTHER_SYLLABLES), "bb")]
    return language.fit_language_model(documents(spark, rows))


def get_window_ends(token_chunks) -> dict[tuple, int]:
    """Return the maximum end offset of each window, keyed by (text index, start offset, width, hash)."""
    ends = {}
    for tokens in token_chunks:
        for width, start_indices, hashes in tokens.windows(WINDOW_WIDTHS):
            for start_index, window_hash in zip(start_indices, hashes):
                key = (
                    tokens.owners[start_index],
                    tokens.starts[start_index],
                    width,
                    window_hash,
                )
                ends[key] = max(ends.get(key, 0), tokens.ends[start_index + width - 1])
    return ends


@parametrize_chunk_sizes
def test_chunks_cover_every_character_exactly_once(monkeypatch, size):
    monkeypatch.setattr(characters, "STRETCH_SIZE", size)
    chunk_texts = [chunk.joined[1:-1] for chunk in CharacterBuffer(TEXTS).stretches()]
    assert len(chunk_texts) > 20 and "".join(chunk_texts) == "\n".join(TEXTS)


@parametrize_chunk_sizes
def test_language_predictions_are_independent_of_chunk_size(monkeypatch, model, size):
    langs, scores = model.predict(TEXTS)
    monkeypatch.setattr(characters, "STRETCH_SIZE", size)
    chunked_langs, chunked_scores = model.predict(TEXTS)
    assert list(chunked_langs) == list(langs) and chunked_scores == pytest.approx(
        scores
    )


@parametrize_chunk_sizes
def test_line_features_are_independent_of_chunk_size(monkeypatch, size):
    expected = extract_line_features(TEXTS)
    assert list(expected.lengths) == [
        len(line) + 1 for text in TEXTS for line in text.split("\n")
    ]
    monkeypatch.setattr(characters, "STRETCH_SIZE", size)
    assert all(map(np.array_equal, extract_line_features(TEXTS), expected))


@parametrize_chunk_sizes
def test_token_windows_are_independent_of_chunk_size(monkeypatch, size):
    monkeypatch.setattr(characters, "STRETCH_SIZE", size)
    assert get_window_ends(
        tokenise_chunks(CharacterBuffer(TEXTS), max(WINDOW_WIDTHS))
    ) == get_window_ends(tokenise(CharacterBuffer(TEXTS)))


def test_span_hash_is_independent_of_sequence_length():
    def hash_span(offset: int) -> int:
        values = np.append(
            np.full(offset, 32, np.uint32), np.array([97, 0x10FFFF, 98], np.uint32)
        )
        return SpanHasher(values).of(np.array([offset]), np.array([offset + 3]))[0]

    assert (
        len(
            {
                hash_span(offset)
                for offset in (0, 5, characters.KEPT_POWERS - 3, characters.KEPT_POWERS)
            }
        )
        == 1
    )


def test_line_context_does_not_cross_document_boundaries():
    lines = extract_line_features(TEXTS)
    unary_scores = []
    padding = np.zeros(len(FEATURES))
    for rows in np.split((lines.features - CRF.centre) / CRF.scale, lines.bounds[1:-1]):
        contexts = zip(rows, [padding, *rows], [*rows[1:], padding])
        unary_scores += [
            np.concatenate([*context, [1]]) @ CRF.weights for context in contexts
        ]
    assert CRF.judge(lines)[0] == pytest.approx(
        ChainBatch(lines.bounds).marginals(np.array(unary_scores), CRF.coupling)
    )


@pytest.mark.parametrize("work", ["language", "quality", "windows"])
def test_peak_memory_is_bounded_for_very_long_line(model, work):
    texts = [f"{prose(4, 2000)} " * 600]
    workloads = {
        "language": lambda: model.predict(texts),
        "quality": lambda: CRF.judge(extract_line_features(texts)),
        "windows": lambda: sum(
            len(tokens.starts)
            for tokens in tokenise_chunks(CharacterBuffer(texts), max(WINDOW_WIDTHS))
        ),
    }
    tracemalloc.start()
    try:
        workloads[work]()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * len(texts[0])

import random
import struct
from itertools import cycle, islice

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gaugeline.llm import queries, sentence_pieces
from gaugeline.llm.viterbi import Segmenter
from gaugeline.llm.word_cache import get_tokenizer_file
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows

PIECE_SCORES = {
    "a": -2.1,
    "b": -2.3,
    "c": -3.7,
    "ab": -3.2,
    "ba": -2.9,
    "aa": -4.6,
    "abc": -4.3,
    "bab": -5.9,
    "caba": -6.1,
}


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=str(model_path))


def encode_with_library(processor, rows: list[tuple]) -> list[tuple]:
    encoded = (
        (doc_id, text or "", processor.encode(text or "")) for doc_id, text in rows
    )
    return [
        (doc_id, ids, len(ids), processor.decode(ids) == text)
        for doc_id, text, ids in encoded
    ]


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a model with default settings. Each piece has its text, score and type (1 = normal, 2 = unknown)."""
    pieces = [
        ("<unk>", 0.0, 2),
        *((piece, score, 1) for piece, score in scores.items()),
    ]
    records = (
        bytes([10, len(piece.encode())])
        + piece.encode()
        + struct.pack("<BfBB", 21, score, 24, piece_type)
        for piece, score, piece_type in pieces
    )
    return b"".join(bytes([10, len(record)]) + record for record in records)


def test_unigram_token_ids_match_sentencepiece():
    rng = random.Random(9)
    pieces = {
        *"abc▁",
        *("".join(rng.choices("abc▁", k=rng.randint(2, 5))) for _ in range(60)),
    }
    # Integer multiples of a power of two sum exactly, both at SentencePiece's floating-point precision and at ours.
    model = build_unigram_model(
        {piece: -rng.randint(1024, 9000) / 1024 for piece in sorted(pieces)}
    )
    texts = [
        "".join(rng.choices("aabbcc  ?", k=rng.randrange(120))) for _ in range(300)
    ]
    actual = sentence_pieces.PieceCodec(model).encode(pa.array(texts)).to_pylist()
    assert actual == SentencePieceProcessor(model_proto=model).encode(texts)


def test_sample_token_ids_match_sentencepiece(spark, library, sample_dir, sample_rows):
    expected = encode_with_library(library, sample_rows)
    assert all(row[-1] for row in expected)
    assert_rows_equal(queries.sentence_piece_ids(spark, str(sample_dir)), expected)


def test_edge_cases_and_random_pieces_round_trip(spark, library, model_path):
    rng = random.Random(6)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, 32000)
    ]
    spaced_texts = [
        "".join(rng.choices(pieces + [" " * 19, "\n", "🦩"] * 900, k=60))
        for _ in range(200)
    ]
    texts = [
        *spaced_texts,
        *(text.replace(" ", "") for text in spaced_texts),
        " " * 100,
        "=" * 99,
        "a ▁ mark",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    encoded_df = sentence_pieces.encode(documents(spark, rows), model_path)
    assert_rows_equal(encoded_df, encode_with_library(library, rows))
    decoded_df = sentence_pieces.decode(encoded_df, model_path)
    assert_rows_equal(
        decoded_df, [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows]
    )


def test_decode_handles_null_special_and_invalid_ids(spark, library, model_path):
    hello_ids = library.encode("hello")
    rows = [
        (1, None),
        (2, []),
        (3, [1, *hello_ids, 2]),
        (4, [*hello_ids, None, 99_999, -1]),
        (5, [*hello_ids, 3 + 0xFF]),
    ]
    decoded_df = sentence_pieces.decode(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), model_path
    )
    assert_rows_equal(
        decoded_df,
        [(1, ""), (2, ""), (3, "hello"), (4, "hello" + " ⁇ " * 3), (5, "hello�")],
    )


def test_empty_input_returns_no_rows(spark, model_path):
    assert (
        sentence_pieces.decode(
            sentence_pieces.encode(documents(spark, []), model_path), model_path
        ).collect()
        == []
    )


@settings(database=None, derandomize=True)
@given(st.text("abc", max_size=60))
def test_unigram_segmentation_is_optimal(text):
    best_scores = [0.0]
    for end in range(1, len(text) + 1):
        best_scores.append(
            max(
                best_scores[end - len(piece)] + PIECE_SCORES[piece]
                for piece in PIECE_SCORES
                if text[:end].endswith(piece)
            )
        )
    pieces = list(Segmenter(PIECE_SCORES, by_merges=False).segment(text))
    assert "".join(pieces) == text and sum(
        map(PIECE_SCORES.get, pieces)
    ) == pytest.approx(best_scores[-1])


@pytest.mark.parametrize("by_merges", [False, True])
def test_segmenter_streams_infinite_input_with_bounded_lookahead(by_merges):
    consumed = []
    stream = (
        consumed.append(character) or character for character in cycle("abcabbaca?ab")
    )
    emitted = "".join(islice(Segmenter(PIECE_SCORES, by_merges).segment(stream), 1000))
    assert "".join(consumed).startswith(emitted) and len(consumed) - len(emitted) <= 8

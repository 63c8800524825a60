"""Encode text to SentencePiece token ids and decode ids back to text.

The `sentencepiece` library loads the model and normalises the text. Segmentation uses the streaming Viterbi search
in `viterbi`, which produces the same ids as the library for both unigram and BPE models. Models with user-defined
or unused pieces are not supported.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from gaugeline.llm.corpus import select_texts
from gaugeline.llm.tasks import (
    Columns,
    WorkerSingleton,
    to_byte_buffers,
    from_byte_buffers,
    map_slices,
    offsets,
)
from gaugeline.llm.viterbi import Segmenter
from gaugeline.llm.word_cache import WORD_END, WordCache

SLICE_BYTES, CACHED_WORDS = 1 << 20, 400_000
# SentencePiece's whitespace marker, and the surface form of its unknown piece.
SPACE_MARK, UNKNOWN_SURFACE = "▁", " ⁇ "


class PieceCodec:
    """Encode and decode Arrow arrays with a SentencePiece model."""

    def __init__(self, model_proto: bytes):
        processor = self._library = SentencePieceProcessor(model_proto=model_proto)
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(
                    b"" if processor.is_control(piece_id) else UNKNOWN_SURFACE.encode()
                )
            else:
                surfaces.append(piece.encode())
                self._ids[piece] = piece_id
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._prefix = " " if processor.normalize("a").startswith(SPACE_MARK) else ""
        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        # BPE models store integer ranks as scores, whereas unigram models store log probabilities.
        self._segmenter = Segmenter(
            scores, by_merges=all(score.is_integer() for score in scores.values())
        )
        # If no piece crosses a word boundary, all paths converge there, so segmentations can be cached per word.
        # Without byte fallback, the unknown piece covers a whole run of characters and may cross a boundary.
        cache_by_word = bool(self._byte_ids) and not any(map(WORD_END.search, scores))
        self._cache = WordCache(
            lambda words: list(map(self._word_ids, words)), cache_by_word, CACHED_WORDS
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = [
            self._library.normalize(text).replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        return self._cache.encode(pa.array(normalised, pa.large_string()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._library.unk_id(),
        )
        data, piece_offsets = to_byte_buffers(self._surfaces.take(flat_ids))
        text_offsets = piece_offsets[
            offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        raw_texts = from_byte_buffers(data, text_offsets, pa.large_binary())
        decoded = [
            text.decode(errors="replace").removeprefix(self._prefix)
            for text in raw_texts.to_pylist()
        ]
        return pa.array(decoded, pa.string())

    def _word_ids(self, word: str) -> list[int]:
        ids, vocab = [], self._ids
        for piece in self._segmenter.segment(word):
            if piece in vocab:
                ids.append(vocab[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            elif ids[-1:] != [self._library.unk_id()]:
                ids.append(self._library.unk_id())
        return ids


def encode(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Encode each row, returning `doc_id`, `token_ids`, `n_tokens` and `round_trip` (whether decoding restores the text).

    Null or empty text yields no ids. An out-of-vocabulary character falls back to its byte ids, or to the unknown
    id if the model has no byte fallback. `round_trip` is false when encoding is lossy, as for a literal "▁",
    which the model treats as a space. Duplicate rows and rows with a null id are encoded like any other.
    """
    codec = _get_worker_codec(docs.sparkSession, model_path)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = codec.get().encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "token_ids": ids,
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "round_trip": pc.equal(codec.get().decode(ids), batch["text"]),
        }

    schema = "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean"
    return map_slices(select_texts(docs), encode_batch, schema, size=SLICE_BYTES)


def decode(encoded_df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and `text`.

    A null list decodes to an empty string, and control ids are skipped. Null or out-of-vocabulary ids decode to
    the unknown piece, and invalid UTF-8 to the replacement character.
    """
    codec = _get_worker_codec(encoded_df.sparkSession, model_path)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "text": codec.get().decode(batch["token_ids"]),
        }

    ids_df = encoded_df.select(
        col("doc_id").cast("long"),
        col("token_ids").try_cast("array<int>").alias("token_ids"),
    )
    return map_slices(ids_df, decode_batch, "doc_id long, text string", by="token_ids")


def _get_worker_codec(
    spark: SparkSession, model_path: str | Path
) -> WorkerSingleton[PieceCodec]:
    model_proto = Path(model_path).read_bytes()
    return WorkerSingleton(spark, lambda: PieceCodec(model_proto))

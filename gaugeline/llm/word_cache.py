"""Word-level tokenization cache for tokenizers whose tokens never cross a word boundary."""

import os
import re
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeline.llm.tasks import to_byte_buffers, from_byte_buffers, to_list_array

MAX_CACHED_WORD_LENGTH = 32
WORD_BATCH_SIZE = 2048
ID_BYTES = 4
# A word ends at a space or newline after a non-whitespace character, or at punctuation after an ASCII letter.
SPACES, STOPS = " \n", ".,;:!?"
WORD_END = re.compile(rf"\S[{SPACES}]|[A-Za-z][{STOPS}]")
WHITE_SPACE = [
    chr(code_point).encode()
    for code_point in range(0x3001)
    if chr(code_point).isspace()
]


def get_tokenizer_file(name: str) -> Path:
    """Return the path of a file in the directory given by the `TOKENIZER_DIR` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Cache around `encode`, which maps texts to token IDs. If `by_word` is false, texts are not split into words.

    Each call scans up to `capacity` cached words, so a batch should contain at least twice that many bytes of text.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        by_word: bool,
        capacity: int,
    ):
        self._encode = encode
        self._by_word = by_word
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.float32)

    def __len__(self) -> int:
        return len(self._words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text as 32-bit integers."""
        data, text_offsets = to_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[_find_word_ends(data)] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_byte_buffers(
            data, word_offsets, pa.large_string()
        ).dictionary_encode()
        packed, id_offsets = to_byte_buffers(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        return to_list_array(
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_BYTES,
            packed.view(np.int32),
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token IDs. The hash table is built on `words`, which is smaller than the cache."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = np.arange(len(misses)) + len(self)
        encoded = (
            self._pack(misses.slice(start, WORD_BATCH_SIZE))
            for start in range(0, len(misses), WORD_BATCH_SIZE)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, *encoded])
        self._uses = np.append(self._uses, np.zeros(len(misses), np.float32))
        self._uses[cache_indices] += 1
        packed_ids = self._ids.take(cache_indices)
        if (
            len(self) > self._capacity
            or self._words.nbytes > self._capacity * MAX_CACHED_WORD_LENGTH
        ):
            self._forget()
        return packed_ids

    def _pack(self, words: pa.Array) -> pa.Array:
        ids = pa.array(
            self._encode(words.to_numpy(zero_copy_only=False).tolist()),
            pa.large_list(pa.int32()),
        )
        return from_byte_buffers(
            ids.values.to_numpy(), ids.offsets.to_numpy() * ID_BYTES, pa.large_binary()
        )

    def _forget(self) -> None:
        """Evict long and least frequently used words. Halve the remaining counts so newer words can outrank them."""
        eligible = np.flatnonzero(
            pc.binary_length(self._words).to_numpy() <= MAX_CACHED_WORD_LENGTH
        )
        retained = np.sort(
            eligible[
                np.argsort(-self._uses[eligible], kind="stable")[
                    : self._capacity * 3 // 4
                ]
            ]
        )
        self._words, self._ids, self._uses = (
            self._words.take(retained),
            self._ids.take(retained),
            self._uses[retained] / 2,
        )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offset of the second character of each `WORD_END` match."""
    delimiters = np.flatnonzero(_is_one_of(data[1:], SPACES + STOPS)) + 1
    preceding_bytes = data[delimiters - 2].astype(np.uint16) << 8 | data[delimiters - 1]
    is_whitespace_suffix = np.zeros((256, 256), bool)
    for encoded in WHITE_SPACE:
        is_whitespace_suffix[
            encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]
        ] = True
    is_first_space = (
        _is_one_of(data[delimiters], SPACES)
        & ~is_whitespace_suffix.ravel()[preceding_bytes]
    )
    return delimiters[is_first_space | _is_one_of(data[delimiters - 1], ascii_letters)]


def _is_one_of(data: np.ndarray, characters: str) -> np.ndarray:
    table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)

"""Represent a batch of texts as one code point array for vectorised word splitting and hashing."""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache, cached_property

import numpy as np

from gaugeline.llm.tasks import mix64, offsets

HASH_BASE = 0x9E3779B97F4A7C15
HASH_BASE_INVERSE = pow(HASH_BASE, -1, 1 << 64)
STRETCH_SIZE, KEPT_POWERS = 1 << 19, 1 << 20
WHITE_SPACE = re.compile(r"\s")


class CharacterBuffer:
    """Concatenated texts, with a newline before and after each."""

    def __init__(self, texts: Sequence[str]):
        self.joined = "\n".join(["", *texts, ""])
        self.text_starts = offsets([len(text) + 1 for text in texts]) + 1

    @cached_property
    def points(self) -> np.ndarray:
        return np.frombuffer(self.joined.encode("utf-32-le"), np.uint32).astype(np.intp)

    @cached_property
    def _present(self) -> np.ndarray:
        return np.flatnonzero(np.bincount(self.points))

    def stretches(self) -> Iterator["Stretch"]:
        """Yield the buffer in chunks, so that derived arrays stay small regardless of text length."""
        yield (chunk := Stretch(self))
        while not chunk.is_last:
            yield (chunk := Stretch(self, chunk.end, chunk.end))

    def mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map `func` over all characters, calling it once per distinct character."""
        lookup = np.zeros(self._present[-1] + 1, dtype)
        lookup[self._present] = [func(chr(code_point)) for code_point in self._present]
        return lookup.take(self.points)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. `positions` must be in ascending order."""
        counts = np.diff(np.searchsorted(positions, self.text_starts))
        return np.repeat(np.arange(len(counts)), counts)


class Stretch(CharacterBuffer):
    """A chunk of `parent` from `start` to a whitespace boundary well past `prev_end`, padded with newlines.

    Text indices are preserved, and adding `shift` to a position gives the position in `parent`. At least half of every
    chunk but the last lies past `prev_end`, so overlapping chunks take linear time. A short remainder is included.
    """

    def __init__(self, parent: CharacterBuffer, start: int = 1, prev_end: int = 1):
        max_end = len(parent.joined) - 1
        min_end = prev_end + max(STRETCH_SIZE, prev_end - start)
        self.end = (
            max_end
            if min_end + STRETCH_SIZE // 2 >= max_end
            else WHITE_SPACE.search(parent.joined, min_end).start()
        )
        super().__init__([parent.joined[start : self.end]])
        self.shift, self.is_last = start - 1, self.end == max_end
        self.text_starts = parent.text_starts - self.shift


class SpanHasher:
    """Computes a 64-bit polynomial hash of any span of an unsigned array in constant time, using prefix sums."""

    def __init__(self, values: np.ndarray):
        self._inverses = _get_powers(HASH_BASE_INVERSE, len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, _get_powers(HASH_BASE, len(values)), out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the runs of true values in `mask`. Its first and last values must be false."""
    edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return edges[::2], edges[1::2]


def lower_point(character: str) -> int:
    """Return a single lowercase code point for a character, so that lowercasing preserves text length."""
    return ord(character.lower()[0])


def _get_powers(base: int, count: int) -> np.ndarray:
    """Return the first `count` powers of `base` modulo 2^64. Each worker caches enough for one chunk."""
    return (
        _cached_powers(base)[:count]
        if count <= KEPT_POWERS
        else np.cumprod(np.full(count, base, np.uint64))
    )


@cache
def _cached_powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(KEPT_POWERS, base, np.uint64))

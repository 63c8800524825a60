"""Streaming Viterbi segmentation of text into the pieces of a SentencePiece vocabulary.

Each character boundary stores a backpointer: the last piece of the best path that reaches it. The maximum piece
length limits how far back a later piece can start. Once the paths from all boundaries in that window converge on one
boundary, further input cannot change the pieces before it, so they are emitted and dropped from the buffer.

A unigram model scores a path by the sum of its pieces' log probabilities. A BPE model has merge ranks instead, but
its segmentation is the only one in which every pair of adjacent pieces is also the segmentation of their own
concatenation. Scoring a transition 0 if that holds and -inf otherwise makes the best path exactly that segmentation.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise
from math import inf

# An out-of-vocabulary character scores this much less than the lowest-scoring piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0
REMEMBERED_ENDINGS = 200_000
REMEMBERED_STEPS = 1_000_000


class _MemoDict(dict):
    """A dictionary that computes and caches the values of missing keys."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: str) -> object:
        value = self[key] = self._compute(key)
        return value


class Segmenter:
    """Viterbi segmenter. `scores` maps each piece to its log probability or, with `by_merges`, its merge priority."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self._scores, self._by_merges = scores, by_merges
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in scores for end in range(len(piece))
        }
        self._longest = max(map(len, scores))
        self._endings = _MemoDict(self._ending)
        self._gains = _MemoDict(lambda piece: _MemoDict(partial(self._gain, piece)))
        self._steps_remembered = 0

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path as they become final. Ties go to the path with the longer last piece.

        A character that no piece covers is yielded on its own.
        """
        suffix_cache = self._endings
        max_piece_length = self._longest
        backpointers = [""]
        path_scores = [0.0]
        prefix = ""
        for character in characters:
            prefix, candidates = suffix_cache[prefix + character]
            best_piece, best_score = character, -inf
            for piece, start, transition_scores in candidates:
                if (
                    score := path_scores[start] + transition_scores[backpointers[start]]
                ) > best_score:
                    best_piece, best_score = piece, score
            backpointers.append(best_piece)
            path_scores.append(best_score)
            if len(backpointers) > max_piece_length and (
                convergence := _find_convergence_point(backpointers, len(prefix))
            ):
                yield from _backtrack(backpointers, convergence)
                del backpointers[:convergence], path_scores[:convergence]
        yield from _backtrack(backpointers, len(backpointers) - 1)

    def _ending(self, window: str) -> tuple[str, list[tuple[str, int, _MemoDict]]]:
        """Return the longest suffix of `window` that is a proper prefix of a piece, and the candidate last pieces."""
        if len(self._endings) > REMEMBERED_ENDINGS:
            self._endings.clear()
        suffixes = [window[start:] for start in range(len(window) + 1)]
        pieces = [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]
        prefix = next(suffix for suffix in suffixes if suffix in self._beginnings)
        return prefix, [(piece, -len(piece), self._gains[piece]) for piece in pieces]

    def _gain(self, piece: str, previous: str) -> float:
        self._steps_remembered += 1
        if self._steps_remembered % REMEMBERED_STEPS == 0:
            self._endings.clear()
            self._gains.clear()
        if self._by_merges:
            return (
                0.0
                if self._merged(previous + piece) == [previous, piece][not previous :]
                else -inf
            )
        return self._scores.get(piece, self._unknown_score)

    def _merged(self, text: str) -> list[str]:
        symbols = list(text)
        while len(symbols) > 1:
            priorities = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            if (max_priority := max(priorities)) == -inf:
                break
            index = priorities.index(max_priority)
            symbols[index] += symbols.pop(index + 1)
        return symbols


def _find_convergence_point(backpointers: list[str], lookback: int) -> int:
    """Return the latest boundary shared by all paths that end in the last `lookback` + 1 boundaries.

    Active paths are tracked in a bitmask with one bit per boundary.
    """
    active_mask = ((2 << lookback) - 1) << (len(backpointers) - 1 - lookback)
    while active_mask & (active_mask - 1):
        last = active_mask.bit_length() - 1
        active_mask = (active_mask ^ (1 << last)) | (
            1 << (last - len(backpointers[last]))
        )
    return active_mask.bit_length() - 1


def _backtrack(backpointers: list[str], boundary: int) -> list[str]:
    path = []
    while boundary:
        path.append(backpointers[boundary])
        boundary -= len(backpointers[boundary])
    return path[::-1]

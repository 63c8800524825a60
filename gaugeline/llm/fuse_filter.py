"""Binary fuse filters (Graf and Lemire, 2022): static membership filters for 64-bit keys, at about 18 bits per key.

Each key maps to three slots in three consecutive segments of a table, filled so that they XOR to the key's 16-bit
fingerprint. There are no false negatives, and the false positive rate is 1 in 65,536.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from gaugeline.llm.tasks import mix64

HEADER_BYTES = 8
MAX_SEGMENT_BITS = 16


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_bits: int
    table: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from unsigned keys, which may repeat. Each retry uses a new seed and 1% more capacity."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Segment length and space factor from the paper, for three slots per key.
        segment_bits = min(int(math.log(size, 3.33) + 2.25), MAX_SEGMENT_BITS)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        for seed in count():
            num_segments = max(
                math.ceil(capacity * 1.01**seed / (1 << segment_bits)), 3
            )
            candidate = cls(
                seed, segment_bits, np.zeros(num_segments << segment_bits, "<u2")
            )
            if candidate._fill(keys):
                return candidate

    @classmethod
    def from_bytes(cls, data: bytes) -> "FuseFilter":
        return cls(
            *np.frombuffer(data, "<u4", 2).tolist(),
            np.frombuffer(data, "<u2", offset=HEADER_BYTES)
        )

    def to_bytes(self) -> bytes:
        return (
            np.array([self.seed, self.segment_bits], "<u4").tobytes()
            + self.table.tobytes()
        )

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slots, fingerprints = self._places(keys)
        return np.bitwise_xor.reduce(self.table[slots], axis=1) == fingerprints

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        segment_length = 1 << self.segment_bits
        hashes = mix64(mix64(keys) + np.uint64(self.seed))
        segment = (hashes >> 32) * (len(self.table) // segment_length - 2) >> 32
        offset_bits = mix64(hashes)
        slots = [
            (segment + k) * segment_length
            + ((offset_bits >> (k * MAX_SEGMENT_BITS)) & (segment_length - 1))
            for k in range(3)
        ]
        return np.stack(slots, axis=1).astype(np.intp), hashes.astype(np.uint16)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots in rounds, then assign those slots in reverse. Return True on success."""
        slots, fingerprints = self._places(keys)
        slot_counts = np.bincount(slots.ravel(), minlength=len(self.table))
        key_index_sums = np.zeros(len(self.table), np.intp)
        np.add.at(key_index_sums, slots.ravel(), np.arange(len(keys)).repeat(3))
        rounds = []
        singleton_slots = np.flatnonzero(slot_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            rounds.append((peeled, singleton_slots[first_indices]))
            affected_slots = slots[peeled].ravel()
            np.subtract.at(slot_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, peeled.repeat(3))
            singleton_slots = affected_slots[slot_counts[affected_slots] == 1]
        for peeled, assigned_slots in reversed(rounds):
            self.table[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.table[slots[peeled]], axis=1
            )
        return not slot_counts.any()

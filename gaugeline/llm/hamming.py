"""Hamming distance self-join of 64-bit fingerprints, using the general pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and give each a threshold of -1 or more, summing to distance - m + 1. Two
fingerprints within the distance then differ by no more than the threshold in at least one partition. Any such
allocation finds every pair, so each fingerprint uses the one with the fewest estimated candidates: it skips (-1)
partitions where its value is common and probes a larger radius where its value is rare.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col

from gaugeline.llm.tasks import WorkerSingleton, mix64, concat_ranges

FINGERPRINT_BITS = 64
FINGERPRINT_MASK = (1 << FINGERPRINT_BITS) - 1
CELL_BITS = 16
# Shuffling one probe costs about as much as comparing this many candidates.
PROBE_COST = 32
MAX_PROBES = 4096
BUCKET_ROWS = 512
QUERY_BATCH_SIZE = 1024
ENTRY_SCHEMA = "bucket long, node long, fingerprint long"


def find_similar_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Return all (`node`, `other`) pairs whose fingerprints differ in 1 to `distance` bits. Pairs may be duplicated.

    `prints` is scanned several times, so it should be materialized. Its `fingerprint` values should be unique.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"distance must be from 0 to {FINGERPRINT_BITS - 1}")
    layout = fit_layout(prints, distance)
    shared_layout = WorkerSingleton(prints.sparkSession, lambda: layout)
    probes_df, index_df = (
        _build_bucket_entries(prints, shared_layout, is_probe)
        for is_probe in (True, False)
    )
    probe_fp = col("probe.fingerprint")
    index_fp = col("index.fingerprint")
    is_match = (probe_fp > index_fp) & (
        bit_count(probe_fp.bitwiseXOR(index_fp)) <= distance
    )
    candidates = probes_df.alias("probe").join(
        index_df.alias("index").hint("merge"), "bucket"
    )
    return candidates.filter(is_match).select(
        "probe.node", col("index.node").alias("other")
    )


@dataclass(frozen=True)
class PartitionLayout:
    """Partition bit masks, plus a fixed-size sketch for estimating bucket sizes.

    `usual` is the expected bucket size in each partition. `excess` is the count above the noise floor in each cell of
    a hashed histogram of all buckets, which identifies skewed buckets.
    """

    distance: int
    masks: list[int]
    usual: list[float]
    excess: np.ndarray

    def index(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bucket keys and the positions of the fingerprints indexed under them. Skewed buckets are salted."""
        for mask in {*self.masks, FINGERPRINT_MASK}:
            buckets = _hash_to_buckets(prints, mask)
            yield buckets + mix64(prints) % self._salts(buckets, mask).astype(
                np.uint64
            ), np.arange(len(prints))

    def probes(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bucket keys and the positions of the fingerprints that must probe them."""
        for mask, thresholds in zip(
            [*self.masks, FINGERPRINT_MASK], self.thresholds(prints)
        ):
            for radius, flip_masks in enumerate(self._flips[mask]):
                rows = np.flatnonzero(thresholds >= radius)
                buckets = _hash_to_buckets(
                    prints[rows, None] ^ flip_masks, mask
                ).ravel()
                salt_counts = self._salts(buckets, mask)
                yield concat_ranges(buckets.view(np.int64), salt_counts), rows.repeat(
                    len(flip_masks)
                ).repeat(salt_counts)

    def thresholds(self, prints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's threshold per partition, with a final row for the full fingerprint.

        In a very large cluster of near duplicates, every partition is skewed. It is then cheaper to enumerate and look
        up every possible neighbour, which bounds the work per fingerprint without missing any pairs.
        """
        costs = np.full((len(self.masks), self.distance + 2, len(prints)), np.inf)
        costs[:, 0] = 0
        min_cost = np.full(len(prints), np.inf)
        for radius in range(self.distance + 1):
            for mask, expected_size, cost in zip(self.masks, self.usual, costs):
                for flip_masks in self._flips[mask][radius : radius + 1]:
                    lower_bound = cost[radius] + (PROBE_COST + expected_size) * len(
                        flip_masks
                    )
                    rows = np.flatnonzero(lower_bound < min_cost)
                    excess_counts = self._crowds(
                        _hash_to_buckets(prints[rows, None] ^ flip_masks, mask)
                    )
                    cost[radius + 1, rows] = lower_bound[rows] + excess_counts.sum(
                        axis=1
                    )
            thresholds, min_cost = allocate_thresholds(costs)
        use_enumeration = (
            PROBE_COST * _probe_count(FINGERPRINT_BITS, self.distance) < min_cost
        )
        return np.vstack(
            [
                np.where(use_enumeration, -1, thresholds),
                np.where(use_enumeration, self.distance, -1),
            ]
        )

    @cached_property
    def _flips(self) -> dict[int, list[np.ndarray]]:
        """The XOR masks that flip exactly `radius` bits, per partition mask and radius within `MAX_PROBES`."""
        flip_masks = {}
        for mask in {*self.masks, FINGERPRINT_MASK}:
            bits = [1 << bit for bit in range(FINGERPRINT_BITS) if mask >> bit & 1]
            radii = [
                radius
                for radius in range(self.distance + 1)
                if _probe_count(len(bits), radius) < np.inf
            ]
            flip_masks[mask] = [
                np.array(list(map(sum, combinations(bits, radius))), np.uint64)
                for radius in radii
            ]
        return flip_masks

    def _crowds(self, buckets: np.ndarray) -> np.ndarray:
        return self.excess[buckets >> (FINGERPRINT_BITS - CELL_BITS)]

    def _salts(self, buckets: np.ndarray, mask: int) -> np.ndarray:
        return self._crowds(buckets) * (mask != FINGERPRINT_MASK) // BUCKET_ROWS + 1


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the cheapest thresholds [partition, query] and their cost, given `costs[partition, threshold + 1, query]`.

    Uses dynamic programming to allocate distance + 1 units; a partition with u units has threshold u - 1.
    """
    queries = np.arange(costs.shape[2])
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        split_costs = [
            cost[: units + 1] + min_costs[units::-1] for units in range(len(cost))
        ]
        choices.append(
            np.array([split_cost.argmin(axis=0) for split_cost in split_costs])
        )
        min_costs = np.array([split_cost.min(axis=0) for split_cost in split_costs])
    remaining = np.full(len(queries), len(min_costs) - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.insert(0, choice[remaining, queries])
        remaining = remaining - allocations[0]
    return np.array([remaining, *allocations]) - 1, min_costs[-1]


def group_correlated_bits(correlation: np.ndarray, num_groups: int) -> list[list[int]]:
    """Split the bits into `num_groups` groups of nearly equal size, greedily adding the most correlated bit to each.

    Correlated bits then skew the buckets of a single partition, which can be skipped, rather than of every partition.
    """
    abs_correlation = np.abs(correlation)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining in range(num_groups, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining):
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def fit_layout(prints: DataFrame, distance: int) -> PartitionLayout:
    """Choose the partitions and estimate their bucket sizes from counts over all fingerprints."""
    total = prints.count()
    joint_probs = _sum_count_vectors(
        prints, _count_bit_pairs, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / max(total, 1)
    bit_probs = joint_probs.diagonal()
    std_devs = np.sqrt(bit_probs * (1 - bit_probs)) + 1e-9
    correlation = (joint_probs - np.outer(bit_probs, bit_probs)) / np.outer(
        std_devs, std_devs
    )
    num_partitions = min(
        range(1, distance + 2), key=lambda n: _estimate_uniform_cost(total, n, distance)
    )
    groups = group_correlated_bits(correlation, num_partitions)
    masks = [sum(1 << bit for bit in group) for group in groups]
    collision_probs = bit_probs**2 + (1 - bit_probs) ** 2

    def build_histogram(values: np.ndarray) -> np.ndarray:
        cells = np.concatenate(
            [
                _hash_to_buckets(values, mask) >> (FINGERPRINT_BITS - CELL_BITS)
                for mask in masks
            ]
        )
        return np.bincount(cells.astype(np.intp), minlength=1 << CELL_BITS)

    histogram = _sum_count_vectors(prints, build_histogram, 1 << CELL_BITS)
    noise_floor = int(np.median(histogram) + 4 * np.sqrt(np.median(histogram)))
    return PartitionLayout(
        distance,
        masks,
        [total * collision_probs[group].prod() for group in groups],
        np.maximum(histogram - noise_floor, 0),
    )


def _probe_count(width: int, radius: int) -> float:
    num_probes = sum(comb(width, k) for k in range(radius + 1))
    return num_probes if num_probes <= MAX_PROBES else np.inf


def _estimate_uniform_cost(total: int, num_partitions: int, distance: int) -> float:
    """Estimate the cost per query for `total` uniformly distributed fingerprints. Huge tables favour fewer partitions."""
    width = FINGERPRINT_BITS // num_partitions
    cost = [
        _probe_count(width, radius) * (PROBE_COST + total / 2**width)
        for radius in range(-1, distance + 1)
    ]
    return (
        num_partitions * PROBE_COST
        + allocate_thresholds(np.array([cost] * num_partitions)[:, :, None])[1][0]
    )


def _hash_to_buckets(prints: np.ndarray, mask: int) -> np.ndarray:
    return mix64(prints | np.uint64(FINGERPRINT_MASK ^ mask))


def _fingerprints_as_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view("<u8")


def _count_bit_pairs(prints: np.ndarray) -> np.ndarray:
    bits = (
        np.unpackbits(prints.view(np.uint8), bitorder="little")
        .reshape(-1, FINGERPRINT_BITS)
        .astype(np.float64)
    )
    return (bits.T @ bits).astype(np.int64).ravel()


def _sum_count_vectors(
    prints: DataFrame, count_cells: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum the count vectors returned by `count_cells` over all fingerprints."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_cells(_fingerprints_as_uint64(batch)) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = prints.select("fingerprint").mapInArrow(
        aggregate_partition, "cell long, count long"
    )
    cells, counts = partial_counts.groupBy("cell").sum("count").toArrow().columns
    totals = np.zeros(size, np.int64)
    totals[cells.to_numpy()] = counts.to_numpy()
    return totals


def _build_bucket_entries(
    prints: DataFrame, shared_layout: WorkerSingleton[PartitionLayout], is_probe: bool
) -> DataFrame:
    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assign_buckets = (
            shared_layout.get().probes if is_probe else shared_layout.get().index
        )
        for batch in batches:
            for offset in range(0, len(batch), QUERY_BATCH_SIZE):
                chunk = batch.slice(offset, QUERY_BATCH_SIZE)
                for buckets, rows in assign_buckets(_fingerprints_as_uint64(chunk)):
                    yield chunk.take(rows).add_column(
                        0, "bucket", pa.array(buckets.view(np.int64))
                    )

    return prints.select("node", "fingerprint").mapInArrow(
        generate_entries, ENTRY_SCHEMA
    )

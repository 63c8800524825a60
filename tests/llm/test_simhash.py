import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from gaugeline.llm import hamming, queries, simhash
from tests.comparison import assert_rows_equal
from tests.llm.corpora import ASCII_LOWER, documents, make_edge_case_rows, prose


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[tuple[int, int, int]]:
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in rows
        if doc_id is not None
    }
    component_ids = {doc_id: doc_id for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            low, high = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = {
                doc_id: low if group == high else group
                for doc_id, group in component_ids.items()
            }
    return [
        (doc_id, fingerprints[doc_id], component_ids[doc_id])
        for doc_id, _ in rows
        if doc_id is not None
    ]


def make_clustered_fingerprints(count: int, max_flips: int) -> np.ndarray:
    """Return `count` random fingerprints plus up to `count` that differ from one centre in at most `max_flips` of the low 20 bits."""
    rng = random.Random(count)
    centre = rng.getrandbits(64)
    cluster = {
        centre
        ^ sum(1 << bit for bit in rng.sample(range(20), rng.randint(0, max_flips)))
        for _ in range(count)
    }
    return np.array(
        sorted(cluster | {rng.getrandbits(64) for _ in range(count)}), np.uint64
    )


def reference_pairs(fingerprints: np.ndarray, max_distance: int) -> set[frozenset]:
    pairs = combinations(enumerate(fingerprints.tolist()), 2)
    return {
        frozenset((i, j))
        for (i, a), (j, b) in pairs
        if (a ^ b).bit_count() <= max_distance
    }


def test_sample_matches_all_pairs_reference(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in reference_groups(sample_rows)
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, str(sample_dir)), expected)


def test_edge_cases_and_transitive_near_duplicates_match_reference(spark):
    words = prose(1, 1500).split()
    rows = make_edge_case_rows()
    for step in range(40):
        words[step * 30] = f"edit{step}"
        rows.append((1000 + step * 7 % 40, " ".join(words)))
    actual = simhash.find_near_duplicates(documents(spark, rows)).collect()
    assert_rows_equal(
        [(doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual],
        reference_groups(rows),
    )
    assert (
        len({row["fingerprint"] for row in actual})
        > len({row["component_id"] for row in actual}) + 10
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_finds_all_similar_pairs_in_dense_cluster(spark, distance):
    fingerprints = make_clustered_fingerprints(400, 6)
    df = spark.createDataFrame(
        list(enumerate(fingerprints.view(np.int64).tolist())),
        "node long, fingerprint long",
    )
    assert set(
        map(frozenset, hamming.find_similar_pairs(df, distance).collect())
    ) == reference_pairs(fingerprints, distance)


@pytest.mark.parametrize("crowding", [0, 2_000, 200_000])
def test_inaccurate_skew_estimates_change_thresholds_but_not_recall(crowding):
    fingerprints = make_clustered_fingerprints(30, 2)
    excess = np.random.default_rng(0).integers(
        crowding + 1, size=1 << hamming.CELL_BITS
    )
    masks = [sum(1 << bit for bit in range(first_bit, 64, 3)) for first_bit in range(3)]
    layout = hamming.PartitionLayout(2, masks, [0.0] * 3, excess)
    rows_by_bucket = {}
    for buckets, rows in layout.index(fingerprints):
        for bucket, row in zip(buckets.view(np.int64), rows):
            rows_by_bucket.setdefault(bucket, []).append(row)
    probes = (
        probe
        for buckets, rows in layout.probes(fingerprints)
        for probe in zip(buckets, rows)
    )
    candidates = {
        frozenset((row, indexed_row))
        for bucket, row in probes
        for indexed_row in rows_by_bucket.get(bucket, ())
    }
    assert candidates >= reference_pairs(fingerprints, 2)
    assert (layout.thresholds(fingerprints)[-1] == 2).any() == (crowding == 200_000)


def test_skips_skewed_bit_partition_and_raises_threshold_of_another(spark):
    fingerprints = np.random.default_rng(1).integers(2**63, size=6000).astype(
        np.uint64
    ) * np.uint64(3)
    fingerprints[:3000] &= np.uint64(2**64 - 2**21)
    df = spark.createDataFrame(
        [(value,) for value in fingerprints.view(np.int64).tolist()], "fingerprint long"
    )
    layout = hamming.fit_layout(df, 2)
    assert layout.masks[0] == 2**21 - 1
    thresholds = layout.thresholds(fingerprints)[:3]
    assert (thresholds.sum(axis=0) == 0).all()
    assert (thresholds[0, :3000] == -1).all() and (
        thresholds[:, 3000:] == 0
    ).mean() > 0.99


def test_threshold_allocation_has_minimum_cost():
    costs = np.random.default_rng(2).random((4, 5, 50)).cumsum(axis=1)
    thresholds, min_costs = hamming.allocate_thresholds(costs)
    allocations = [units for units in product(range(5), repeat=4) if sum(units) == 4]
    assert np.allclose(
        min_costs,
        np.min([costs[range(4), units].sum(axis=0) for units in allocations], axis=0),
    )
    assert np.allclose(
        min_costs,
        np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(axis=(0, 1)),
    )

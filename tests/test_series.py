"""Test the iterative time series operators against brute-force reference implementations in plain Python."""

import random
import statistics
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

from gaugeline import schemas
from gaugeline.operators import (
    alarms,
    audits,
    coincidence,
    outliers,
    segmentation,
    smoothing,
)
from gaugeline.operators.components import connected_components
from gaugeline.session import session_settings
from tests.comparison import assert_rows_equal
from tests.samples import INFINITY, NAN, at, make_df, series


def squared_error(values: list[float]) -> Fraction:
    exact = [Fraction(str(value)) for value in values]
    return sum(value * value for value in exact) - sum(exact) ** 2 / len(exact)


def reference_segments(values: list[float], start: int = 0) -> list[tuple]:
    splits = [
        (squared_error(values[:split]) + squared_error(values[split:]), split)
        for split in range(10, len(values) - 9)
    ]
    error = squared_error(values)
    if splits and error and min(splits)[0] <= error * Fraction(4, 5):
        split = min(splits)[1]
        return reference_segments(values[:split], start) + reference_segments(
            values[split:], start + split
        )
    return [
        (at(start), at(start + len(values) - 1), len(values), statistics.fmean(values))
    ]


def test_level_segments_match_exact_reference(spark, either_block_size):
    rng = random.Random(2)
    levels = (1e6, 1e6 + 9, 1e6 + 3, 1e6 + 20)
    signals = {
        "steps": [
            level + rng.gauss(0, 1)
            for level in levels
            for _ in range(rng.randrange(12, 50))
        ],
        "noise": [rng.gauss(0, 1) for _ in range(90)],
        "tie": [0.1] * 15 + [0.7] * 8 + [0.1] * 15,
        "flat": [0.1] * 70,
        "short": [1.0] * 9 + [9.0] * 10,
        "single": [3.0],
        "fine tie": [1013.25] * 15 + [1013.255] * 3 + [1013.26] * 15,
    }
    for i in range(40):
        level, step, run_length = (
            rng.randrange(10**7) / 1000,
            rng.choice([0.005, 0.1, 7]),
            rng.randrange(15, 19),
        )
        signals[f"tie {i}"] = [
            round(level + step * n, 3)
            for n in [0] * run_length + [1] * 3 + [2] * run_length
        ]
    rows = [row for sensor, values in signals.items() for row in series(sensor, values)]
    rows += (
        rows[:20]
        + series("flat", [NAN, None, INFINITY, -5.0])
        + series(None, [1.0])
        + [("flat", "m", 9.0, None)]
    )
    expected = [
        (sensor, "m", *segment)
        for sensor, values in signals.items()
        for segment in reference_segments(values)
    ]
    assert_rows_equal(
        segmentation.level_segments(make_df(spark, rows, schemas.READING)), expected
    )


def test_control_limits_iterate_until_convergence(spark, either_block_size):
    values = [0.1] * 60 + [100.0**power for power in range(1, 7)]
    result = outliers.control_limits(
        make_df(spark, series("s", values) + series("few", [1.0] * 9), schemas.READING)
    )
    assert_rows_equal(result, [("s", "m", 66, 60, 0.1, 0.1, 0.1, 6)])


def test_control_limits_keep_boundary_points_and_exclude_points_just_outside(
    spark, either_block_size
):
    rng = random.Random(3)
    cases = [(50.0, 3.0)] + [
        (rng.randrange(10**6) / 100, rng.choice([0.03, 0.3, 6.0])) for _ in range(40)
    ]
    rows = series("beyond", [50.0] * 65 + [53.0001] + [53.0] * 3 + [47.0] * 4)
    expected = [("beyond", "m", 73, 65, 50.0, 50.0, 50.0, 2)]
    for i, (center, margin) in enumerate(cases):
        limits = [round(center - margin, 2), round(center + margin, 2)]
        rows += series(f"s{i}", rng.sample([center] * 65 + limits * 4, 73))
        expected.append((f"s{i}", "m", 73, 73, center, *limits, 0))
    assert_rows_equal(
        outliers.control_limits(make_df(spark, rows, schemas.READING)), expected
    )


def test_smoothing_propagates_large_spike_across_blocks_and_arrow_batches(
    spark, either_block_size
):
    signals = {"spiked": [1e40] + [1.0] * 399, "other": [80.0, 100.0, 70.0]}
    rows = [row for sensor, values in signals.items() for row in series(sensor, values)]
    levels = [
        level
        for values in signals.values()
        for level in accumulate(values, lambda acc, x: 0.2 * x + 0.8 * acc)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = smoothing.smoothed_trend(make_df(spark, rows, schemas.READING))
        result = result.select(*schemas.READING.names, "smoothed_value")
        assert_rows_equal(result, [(*row, level) for row, level in zip(rows, levels)])


def reference_connected_components(edges: list[tuple]) -> dict:
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def test_connected_components_handle_long_chains(spark):
    nodes = random.Random(4).sample(
        [f"n{i}" for i in range(68)] + ["Ａ", "\U0001f321"], 70
    )
    edges = [
        *pairwise(nodes[:50]),
        *((nodes[50], node) for node in nodes[51:]),
        ("Ａx", "\U0001f321x"),
    ]
    edges_df = make_df(
        spark, edges, schemas.build_schema(node=schemas.TEXT, other=schemas.TEXT)
    )
    assert_rows_equal(
        connected_components(edges_df), reference_connected_components(edges).items()
    )


def test_alarm_groups_match_all_pairs_reference(spark):
    rng = random.Random(6)
    alarm_times = {
        f"s{i}": set(rng.sample(range(1, 400), rng.randrange(1, 8))) for i in range(120)
    }
    for sensor in list(alarm_times)[:40]:
        alarm_times[sensor].add(0)
    alarm_times |= {
        "always": set(range(1, 90)),
        "twin": {500, 501},
        "other twin": {500, 501},
        "once": {500},
    }
    alarm_times |= {f"link{i}": set(range(700 + 2 * i, 704 + 2 * i)) for i in range(12)}
    alarm_times |= {
        f"machine{i}": set(rng.sample(range(600, 612), 9)) for i in range(15)
    }
    rows = [
        (sensor, "m", 91.0, at(minute))
        for sensor, minutes in alarm_times.items()
        for minute in minutes
    ]
    rows += rows[:50] + [
        ("once", "m", value, at(501)) for value in (90.0, NAN, INFINITY)
    ]
    rows += series(None, [99.0] * 2, 500)

    labels = reference_connected_components(
        [
            (a, b)
            for a, b in combinations(alarm_times, 2)
            if len(alarm_times[a] & alarm_times[b]) > 1
        ]
    )
    expected = [
        (sensor, label, list(labels.values()).count(label))
        for sensor, label in labels.items()
    ]
    assert len(set(labels.values())) > 3
    assert_rows_equal(
        alarms.find_alarm_groups(make_df(spark, rows, schemas.READING)), expected
    )


def test_alarm_groups_are_found_when_each_timestamp_has_different_leader(
    spark, monkeypatch
):
    """Use many small, disjoint plants whose high-frequency sensors each lead one timestamp but link to no sensor."""
    monkeypatch.setattr(coincidence, "PATHS_PER_TASK", 3)
    rng, alarm_times = random.Random(8), {}
    for plant in range(60):
        shared_times = range(1000 * plant, 1000 * plant + rng.randrange(4, 16))
        for i in range(rng.randrange(2, 12)):
            alarm_times[f"{plant}-{i}"] = set(
                rng.sample(shared_times, rng.randrange(1, 5))
            )
        for i, minute in enumerate(
            rng.sample(shared_times, rng.randrange(len(shared_times))), start=1
        ):
            alarm_times[f"{plant}-busy{i}"] = {
                minute,
                *range(shared_times[0] + 20 * i, shared_times[0] + 20 * i + 6),
            }
    rows = [
        (sensor, "m", 91.0, at(minute))
        for sensor, minutes in alarm_times.items()
        for minute in minutes
    ]
    labels = reference_connected_components(
        [
            (a, b)
            for a, b in combinations(alarm_times, 2)
            if len(alarm_times[a] & alarm_times[b]) > 1
        ]
    )
    assert_rows_equal(
        alarms.find_alarm_groups(make_df(spark, rows, schemas.READING)).drop(
            "group_size"
        ),
        labels.items(),
    )


def test_sensors_that_always_cooccur_produce_one_edge_each(spark):
    alarms_df = spark.range(300 * 300).selectExpr(
        "id div 300 AS sensor", "id % 300 AS moment"
    )
    assert coincidence.build_cooccurrence_edges(alarms_df).count() == 300


def test_offset_audit_finds_gaps_within_and_between_buckets(spark):
    offsets = [3, 4, 4, 6, 7, 8, 40, 2**40]
    audit = audits.audit_offsets(
        make_df(spark, [(0, offset) for offset in offsets], schemas.MESSAGE),
        stretch_bits=2,
    )
    assert_rows_equal(audit, [(0, 3, 2**40, 7, 1, 3, 2**40 - 9, 2**40 - 41)])


def test_offset_audit_counts_offsets_at_bitmap_word_boundaries(spark):
    partitions = {0: range(128), 1: [-65, -1, 0, 63, 64], 2: [2**63 - 3, 2**63 - 1]}
    rows = [
        (partition, offset)
        for partition, offsets in partitions.items()
        for offset in offsets
    ]
    expected = [
        (0, 0, 127, 128, 0, 0, 0, 0),
        (1, -65, 64, 5, 0, 2, 125, 63),
        (2, 2**63 - 3, 2**63 - 1, 2, 0, 1, 1, 1),
    ]
    assert_rows_equal(
        audits.audit_offsets(make_df(spark, rows, schemas.MESSAGE)), expected
    )

"""Test named queries against hand-computed results, with rows on both sides of every threshold."""

import math
from datetime import timedelta

import pytest

from gaugeline import schemas
from gaugeline.jobs.history import HistoryTable
from gaugeline.plans import discover_queries
from gaugeline.plans.periods import RUN_TIME
from gaugeline.storage.table import Table
from tests.comparison import assert_rows_equal
from tests.samples import NAN, at, make_df, payload, series, write_data_folder

ONE_MICROSECOND = timedelta(microseconds=1)
DAY_ONE, DAY_TWO = at(0).date(), at(1440).date()
# 503 sensors: two with null timestamps, 496 with distinct timestamps, and five tied for the feed's last two ranks.
MASTER_ROWS = [
    ("z", "Vibration (Hz)", 90.0, None),
    ("y", "Vibration (Hz)", NAN, None),
    *((f"s{number:03}", "m", 75.0, at(1000 - number)) for number in range(496)),
    *(
        (name, "anti-VIBRATION", 91.0 + 3 * index, at(0))
        for index, name in enumerate("Aabcd")
    ),
]


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(name: str, *parameters: object, **tables: list[tuple]):
        return discover_queries()[name](
            spark, write_data_folder(tmp_path, **tables), *parameters
        )

    return run_query


def points(*time_value_pairs: tuple, metric: str = "m") -> list[tuple]:
    return [("s", metric, value, time) for time, value in time_value_pairs]


def sent(*events: tuple) -> list[tuple]:
    """Build message rows from (sensor ID, send time, event time) tuples."""
    return [
        (0, offset, send_time, None, payload(sensor, 1, event_time))
        for offset, (sensor, send_time, event_time) in enumerate(events)
    ]


def make_live_messages() -> list[tuple]:
    """Build messages for the 200-row feed: 25 from `hot` (latest is CRITICAL) and 175 from `calm`; `old` is cut off."""
    readings = [("old", 0, "CRITICAL"), *[("calm", 7, "OK")] * 175]
    readings += [
        *(("hot", value, "OK") for value in [*range(1, 24), 100]),
        ("hot", 99, "CRITICAL"),
    ]
    payloads = (
        payload(sensor, value, at(n), "m", status=status)
        for n, (sensor, value, status) in enumerate(readings)
    )
    return [(0, offset, at(0), None, text) for offset, text in enumerate(payloads)]


def test_gold_feed_breaks_ties_at_500_row_limit(ask):
    feed_df = ask("gold_feed", sensor_master=MASTER_ROWS[::-1]).filter(
        "feed_rank NOT BETWEEN 4 AND 497"
    )
    expected = [
        (1, "y", "CRITICAL"),
        (2, "z", "WARNING"),
        (3, "s000", "HEALTHY"),
        (498, "s495", "HEALTHY"),
    ]
    expected += [(499, "A", "CRITICAL"), (500, "a", "CRITICAL")]
    assert_rows_equal(feed_df.select("feed_rank", "sensor_id", "status"), expected)


def test_gold_aggregates_include_only_feed_rows(ask):
    assert_rows_equal(
        ask("gold_kpis", sensor_master=MASTER_ROWS), [(3, (90 + 91 + 94) / 3, 500)]
    )
    expected_box_stats = [
        ("anti-VIBRATION", "CRITICAL", 2, 91.0, 91.75, 92.5, 93.25, 94.0),
        ("Vibration (Hz)", "WARNING", 1, *[90.0] * 5),
        ("m", "HEALTHY", 496, *[75.0] * 5),
    ]
    assert_rows_equal(
        ask("gold_box_stats", sensor_master=MASTER_ROWS), expected_box_stats
    )
    assert_rows_equal(
        ask("gold_box_stats", list("Aab"), sensor_master=MASTER_ROWS),
        expected_box_stats[:1],
    )


def test_asset_panel_filters_after_feed_limit(ask):
    history = [
        (name, "m", 1.0, None, at(0))
        for name in ["a", "a", "b", *(f"s{number:03}" for number in range(10))]
    ]
    history.append(("z", "m", 1.0, None, at(0), at(1)))
    panel_df = ask(
        "gold_asset_panel", sensor_master=MASTER_ROWS, sensor_history=history
    )
    expected = [
        *((f"s{number:03}", number + 3, number + 3, True) for number in range(10)),
        ("a", 2, 500, False),
    ]
    assert_rows_equal(
        panel_df.select("sensor_id", "picker_position", "feed_rank", "in_table"),
        expected,
    )


def test_live_sensor_panel_and_box_stats(ask):
    panel_df = ask("live_sensor_panel", sensor_messages=make_live_messages())
    expected = [("hot", rank, rank <= 20, 26 - rank) for rank in range(1, 26)]
    assert_rows_equal(
        panel_df.select("sensor_id", "feed_rank", "in_table", "trend_position"),
        expected,
    )
    expected_box_stats = [
        ("m", "OK", 24, 1.0, 6.75, 12.5, 18.25, 100.0),
        ("m", "CRITICAL", 1, *[99.0] * 5),
    ]
    assert_rows_equal(
        ask("live_box_stats", ["hot", "old"], sensor_messages=make_live_messages()),
        expected_box_stats,
    )


def test_selection_distributions_compute_whiskers_and_kernel_density(ask):
    plots_df = ask(
        "selection_distributions",
        ["hot"],
        list("Aab"),
        sensor_messages=make_live_messages(),
        sensor_master=MASTER_ROWS,
    )
    whiskers_df = plots_df.filter("dashboard = 'live'").select(
        "lower_whisker", "upper_whisker", "outlier_count", "density"
    )
    assert_rows_equal(whiskers_df, [(1.0, 23.0, 1, None), (99.0, 99.0, 0, None)])
    bandwidth = 1.06 * 3 / math.sqrt(2) * 2**-0.2
    endpoint_density = (1 + math.exp(-4.5 / bandwidth**2)) / (
        2 * bandwidth * math.sqrt(2 * math.pi)
    )
    endpoints_df = plots_df.filter("step NOT BETWEEN 1 AND 48").select(
        "step", "grid_value", "density"
    )
    assert_rows_equal(
        endpoints_df, [(0, 91.0, endpoint_density), (49, 94.0, endpoint_density)]
    )


def test_alarm_episodes_and_reliability_metrics(ask):
    second_start = at(60) + ONE_MICROSECOND
    rows = points(
        (at(0), 91.0),
        (at(30), 95.0),
        (second_start, 92.0),
        (second_start + timedelta(minutes=30), 90.0),
    )
    rows += points((at(200), 99.0), (at(230) + ONE_MICROSECOND, 1.0))
    episodes = [
        (at(0), at(30), 2, 95.0, None),
        (second_start, second_start, 1, 92.0, at(90) + ONE_MICROSECOND),
        (at(200), at(200), 1, 99.0, None),
    ]
    assert_rows_equal(
        ask("alarm_episodes", staged_readings=rows),
        [("s", "m", *episode) for episode in episodes],
    )
    assert_rows_equal(
        ask("alarm_reliability", staged_readings=rows),
        [("s", "m", 3, 1, 6000.0, 1800.0, 1800.0, at(200))],
    )


def test_health_durations_are_capped_at_30_minutes_and_split_at_midnight(ask):
    durations_df = ask(
        "health_durations",
        staged_readings=points((at(0), 75.0), (at(1420), 90.0), (at(1430), 100.0)),
    )
    expected = [
        ("s", "m", DAY_ONE, 1800.0, 600.0, 600.0, 83.0),
        ("s", "m", DAY_TWO, 0.0, 0.0, 1200.0, 100.0),
    ]
    assert_rows_equal(durations_df, expected)


def test_reporting_gaps_must_exceed_one_hour(ask):
    rows = points(
        (at(0), None), (at(60), 1.0), (at(120) + ONE_MICROSECOND, 1.0), (RUN_TIME, 1.0)
    )
    rows.append(("just in time", "m", 1.0, RUN_TIME - timedelta(hours=1)))
    expected = [
        ("s", at(60), at(120) + ONE_MICROSECOND, 3600.000001),
        ("s", at(120) + ONE_MICROSECOND, None, 142 * 3600 - 1e-6),
    ]
    assert_rows_equal(ask("reporting_gaps", staged_readings=rows), expected)


def test_sensor_is_stuck_after_five_identical_values(ask):
    rows = series("s", [1.0] * 4 + [2.0] * 3 + [None] + [2.0] * 2 + [3.0] * 5)
    expected = [
        ("s", "m", at(4), at(9), 2.0, 5, False),
        ("s", "m", at(10), at(14), 3.0, 5, True),
    ]
    assert_rows_equal(ask("stuck_sensors", staged_readings=rows), expected)


def test_resampling_interpolates_only_short_gaps(ask):
    resampled_df = ask(
        "resampled_series",
        staged_readings=points((at(4), 10.0), (at(10), 70.0), (at(41), 0.0)),
    )
    expected = [
        (at(5), 10.0, 20.0),
        (at(10), 70.0, 70.0),
        *((at(minute), 70.0, None) for minute in range(15, 41, 5)),
    ]
    expected += [(at(minute), 0.0, None) for minute in range(45, 71, 5)]
    assert_rows_equal(
        resampled_df.select("grid_time", "held_value", "interpolated_value"), expected
    )


def test_aligned_metrics_use_30_minute_lookback(ask):
    rows = points(
        (at(30), 1.0), (at(30) + ONE_MICROSECOND, 2.0), metric="temperature (C)"
    )
    rows += points((at(0), 5.0), (at(31), 6.0), metric="Vibration") + points(
        (at(30), 9.0), metric="Pressure"
    )
    expected = [
        ("s", at(30), 1.0, 5.0, at(0), 9.0, at(30)),
        ("s", at(30) + ONE_MICROSECOND, 2.0, None, None, 9.0, at(30)),
    ]
    assert_rows_equal(ask("aligned_metrics", staged_readings=rows), expected)


def test_downsampling_keeps_first_last_and_earliest_min_max_per_hour(ask):
    downsampled_df = ask(
        "trend_downsample",
        staged_readings=series("s", [5.0, 9.0, 1.0, 9.0, 1.0, 4.0], start=55),
    )
    flags_by_minute = {55: "f", 56: "x", 57: "n", 59: "l", 60: "flnx"}
    expected = [
        (at(minute), *(flag in flags for flag in "flnx"))
        for minute, flags in flags_by_minute.items()
    ]
    assert_rows_equal(
        downsampled_df.select(
            "ingestion_timestamp", "is_first", "is_last", "is_min", "is_max"
        ),
        expected,
    )


def test_watermark_drops_ties_and_some_new_readings(ask):
    messages = sent(
        ("a", at(0), at(20)),
        ("b", at(29), at(10)),
        ("a", at(30), at(20)),
        ("b", at(31), at(15)),
    )
    messages += [
        (1, *message[1:])
        for message in sent(("c", at(32), at(1)), ("b", at(33), at(21)))
    ]
    audit_df = ask("late_reading_audit", sensor_messages=messages * 2)
    assert_rows_equal(audit_df, [(at(0), None, 2, 0, 0), (at(30), at(20), 4, 3, 2)])


def test_clock_is_behind_only_with_consistent_lag_across_readings(ask):
    cases = {
        "one late message": ([600], "unknown"),
        "two alike": ([5, 5], "unknown"),
        "scattered": ([5, 60, 700], "unknown"),
        "mostly scattered": ([5, 5, 5, 60, 120, 300, 700], "unknown"),
        "slow": ([5, 5.5, 6, 700], "behind"),
        "good": ([1, 600], "in_step"),
        "fast": ([-1.1, 0], "ahead"),
        "restarted": ([0, 10**6], "reset"),
    }
    rows = [
        (name, at(1000 * n), at(1000 * n - lag))
        for name in cases
        for n, lag in enumerate(cases[name][0])
    ]
    audit_df = ask(
        "device_clock_audit",
        sensor_messages=sent(*rows, *[("three at once", at(9), at(0))] * 3),
    )
    expected = [(name, status) for name, (_, status) in cases.items()] + [
        ("three at once", "unknown")
    ]
    assert_rows_equal(audit_df.select("sensor_id", "clock"), expected)


def test_invalid_history_is_audited_and_repaired(spark, ask, tmp_path):
    versions = [(1.0, 0, 10), (2.0, 10, 20), (3.0, 30, None), (3.0, 30, None)]
    versions += [(NAN, 40, 50), (9.0, 40, None), (4.0, 60, 60)]
    history = [
        ("s", "m", value, None, at(start), end and at(end))
        for value, start, end in versions
    ]
    history.append((None, "m", 0.0, None, at(0), None))
    assert_rows_equal(
        ask("history_integrity", sensor_history=history), [("s", 7, 3, 1, 3, 1, False)]
    )

    history_table = HistoryTable(spark, tmp_path / "history").start_from(
        make_df(spark, history, schemas.HISTORY)
    )
    quarantine = Table(spark, tmp_path / "quarantine")
    expected_versions = [(1.0, 10), (2.0, 20), (3.0, 40), (NAN, 50)]
    for run in range(2):
        repaired_df = history_table.repair(quarantine, at(100 + run)).select(
            "metric_value", "valid_to", "shortened"
        )
        assert_rows_equal(
            repaired_df,
            [
                (value, at(end), value == 3 and run == 0)
                for value, end in expected_versions
            ],
        )
    assert_rows_equal(
        history_table.read().select("metric_value", "valid_to"),
        repaired_df.drop("shortened"),
    )
    expected_quarantined = [
        (3.0, "repeat", 1),
        (9.0, "outranked", 1),
        (4.0, "no_length", 1),
        (0.0, "no_sensor", 1),
    ]
    assert_rows_equal(
        quarantine.read().select("metric_value", "reason", "copies"),
        expected_quarantined,
    )


def test_version_validity_includes_start_and_excludes_end(ask):
    versions = [
        ("a", 90.0, at(0), at(1440)),
        ("b", 99.0, at(-5), None),
        ("b", None, at(1440), None),
    ]
    versions.append(("c", NAN, at(0) + ONE_MICROSECOND, at(1440) + ONE_MICROSECOND))
    history = [
        (sensor, "m", value, None, start, end) for sensor, value, start, end in versions
    ]
    expected = [
        (at(0), "WARNING", 1),
        (at(0), "CRITICAL", 1),
        (at(1440), "HEALTHY", 1),
        (at(1440), "CRITICAL", 1),
    ]
    assert_rows_equal(
        ask("history_daily_health", at(0), at(1440), sensor_history=history), expected
    )


def test_reconciliation_classifies_each_master_staging_mismatch(ask):
    cases = {
        "missing_in_master": ((1.0, at(1)), None),
        "missing_in_staging": ((1.0, None), (1.0, at(1))),
        "master_behind": ((1.0, at(1)), (1.0, None)),
        "master_ahead": ((1.0, at(1)), (2.0, at(1) + ONE_MICROSECOND)),
        "value_differs": ((None, at(1)), (0.0, at(1))),
        "equal": ((NAN, at(1)), (NAN, at(1))),
    }
    staged = [(name, "m", *row) for name, (row, _) in cases.items()] + [
        ("equal", "m", 5.0, at(1))
    ]
    master = [(name, "other", *row) for name, (_, row) in cases.items() if row]
    reconciliation_df = ask(
        "master_reconciliation", staged_readings=staged, sensor_master=master
    )
    assert_rows_equal(
        reconciliation_df.select("sensor_id", "outcome"), zip(cases, cases)
    )


def test_rollup_counts_distinct_sensors_at_every_grain(ask):
    readings = [
        ("a", 91, at(0), "x"),
        ("a", 95, at(0), "y"),
        ("b", 90, at(0), "x"),
        ("b", None, None, "x"),
    ]
    messages = [
        (0, offset, at(0), None, payload(*reading))
        for offset, reading in enumerate(readings)
    ]
    expected = [
        ("day_metric", DAY_ONE, "X", 2, 2, 1, 1, 91.0),
        ("day_metric", DAY_ONE, "Y", 1, 1, 1, 1, 95.0),
        ("day_metric", None, "X", 1, 1, 0, 0, None),
        ("day", DAY_ONE, None, 3, 2, 2, 1, 95.0),
        ("day", None, None, 1, 1, 0, 0, None),
        ("metric", None, "X", 3, 2, 1, 1, 91.0),
        ("metric", None, "Y", 1, 1, 1, 1, 95.0),
        ("total", None, None, 4, 2, 2, 1, 95.0),
    ]
    assert_rows_equal(ask("metric_rollup", sensor_messages=messages), expected)

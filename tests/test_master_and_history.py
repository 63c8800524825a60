import random
from datetime import datetime, timedelta

import pytest

from gaugeline import schemas
from gaugeline.functions.times import DAY, truncate_to_day, timestamp_literal
from gaugeline.jobs.history import HistoryTable
from gaugeline.operators import bronze, master, point_in_time, silver
from tests.comparison import assert_rows_equal
from tests.samples import NAN, at, make_df, messages, payload


def make_bronze_df(spark, *readings):
    payloads = [payload(sensor, value, time, "m") for sensor, value, time in readings]
    return bronze.bronze_readings(bronze.to_typed_messages(messages(spark, payloads)))


def test_latest_per_sensor_prefers_null_timestamp_and_breaks_ties_by_later_message(
    spark,
):
    readings = make_bronze_df(
        spark,
        ("a", 1, None),
        ("a", 2, at(9)),
        ("b", 3, at(1)),
        ("b", None, at(1)),
        (None, 5, at(0)),
    )
    latest = master.get_latest_per_sensor(readings)
    assert_rows_equal(
        latest,
        [("a", "m", 1.0, None), ("b", "m", None, at(1)), (None, "m", 5.0, at(0))],
    )


def test_merge_drops_readings_not_above_global_watermark(spark):
    existing = [
        ("a", "old", 1.0, at(0)),
        ("b", "old", 2.0, at(10)),
        (None, "old", 3.0, at(0)),
    ]
    late = [("a", 7, at(10)), ("a", 7, None), ("unknown", 7, at(5))]
    readings = make_bronze_df(
        spark, *late, ("b", None, at(11)), ("c", 8, at(12)), (None, 9, at(13))
    )
    merged = master.merge(make_df(spark, existing, schemas.MASTER), readings)
    upserted = [
        ("b", "m", None, at(11)),
        ("c", "m", 8.0, at(12)),
        (None, "m", 9.0, at(13)),
    ]
    assert_rows_equal(merged, [existing[0], existing[2], *upserted])


def test_merge_accepts_all_readings_when_master_has_no_watermark(spark):
    merged = master.merge(
        make_df(spark, [("a", "old", 1.0, None)], schemas.MASTER),
        make_bronze_df(spark, ("a", 2, at(-99))),
    )
    assert_rows_equal(merged, [("a", "m", 2.0, at(-99))])


def test_snapshot_closes_and_opens_versions_idempotently(
    spark, tmp_path, stop_before_commit
):
    old = {"same": 1.0, "nan": NAN, "null": None, "changed": 1.0, "nulled": 1.0}
    old |= {"gone": 1.0, None: 1.0, "twice": 1.0}
    versions = [
        (sensor, "old", value, None, at(0), None)
        for sensor, value in [*old.items(), ("twice", 2.0)]
    ]
    versions.append(("back", "old", 1.0, None, at(0), at(1)))
    new = {
        "same": 1.0,
        "nan": NAN,
        "null": None,
        "changed": 2.0,
        "nulled": None,
        "twice": 2.0,
        "back": 1.0,
        None: 1.0,
    }
    staged = make_df(
        spark,
        [(sensor, "new", value, at(5)) for sensor, value in new.items()],
        schemas.STAGED_READING,
    )
    history = HistoryTable(spark, tmp_path / "history").start_from(
        make_df(spark, versions, schemas.HISTORY)
    )

    stop_before_commit("history")
    with pytest.raises(InterruptedError):
        history.snapshot(staged, at(30))
    assert_rows_equal(history.read(), versions)

    result = (
        history.snapshot(staged, at(30))
        .snapshot(staged, at(30))
        .snapshot(staged, at(60))
        .read()
        .collect()
    )
    assert {row.sensor_id for row in result if row.valid_to == at(30)} == {
        "changed",
        "nulled",
        "gone",
        None,
        "twice",
    }
    assert {row.sensor_id for row in result if row.valid_from == at(30)} == {
        "changed",
        "nulled",
        "back",
    }
    assert len(result) == len(versions) + 3


def test_backfill_matches_nightly_snapshots_and_can_continue_incrementally(
    spark, tmp_path, odd_tables
):
    staged = make_df(spark, odd_tables["staged_readings"], schemas.STAGED_READING)
    run_time_col = truncate_to_day("load_timestamp") + DAY
    first_run, *later_runs = sorted(
        row[0] for row in staged.select(run_time_col).distinct().collect()
    )
    incremental = HistoryTable(spark, tmp_path / "stepwise").backfill(
        staged.filter(run_time_col == timestamp_literal(first_run))
    )
    for run_time in later_runs:
        incremental.snapshot(
            staged.filter(run_time_col == timestamp_literal(run_time)), run_time
        )
    assert_rows_equal(
        HistoryTable(spark, tmp_path / "at once").backfill(staged).read(),
        incremental.read(),
    )


def test_as_of_join_picks_latest_valid_version_when_many_overlap(
    spark, monkeypatch, tiny_blocks
):
    monkeypatch.setattr(point_in_time, "EXPANSION", 8)
    rng = random.Random(5)
    starts = [at(rng.randrange(500)) for _ in range(150)]
    versions = [
        (
            start,
            float(rng.randrange(3)),
            start + timedelta(minutes=rng.choice([0, 1, 3, 9, 400])),
        )
        for start in starts
    ]
    history = make_df(
        spark,
        [("s", "m", value, None, start, end) for start, value, end in versions],
        schemas.HISTORY,
    )
    times = [at(minute) for minute in range(-1, 902)]

    def get_version_as_of(time: datetime) -> tuple:
        return max(
            ((start, value) for start, value, end in versions if start <= time < end),
            default=(None, None),
        )

    readings = silver.messages_to_silver(
        messages(spark, [payload("s", 1, time) for time in times])
    )
    joined = point_in_time.join_history_as_of(readings, history)
    assert_rows_equal(
        joined.select("ingestion_timestamp", "version_from", "version_value"),
        [(time, *get_version_as_of(time)) for time in times],
    )

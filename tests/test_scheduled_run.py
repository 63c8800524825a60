"""Tests for the scheduled pipeline, the warehouse it builds, and the CLI."""

import logging
import re
from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest
from pyarrow import parquet

from gaugeline import cli, schemas
from gaugeline.jobs import checks
from gaugeline.jobs.hourly_refresh import HourlyStatsTable
from gaugeline.jobs.scheduled import ScheduledPipeline
from gaugeline.jobs.warehouse import Warehouse
from gaugeline.operators import quality
from gaugeline.plans import load_reference_sql
from gaugeline.sources.tables import build_table_sql
from gaugeline.storage.ledger import NO_WAIT_POLLING
from gaugeline.storage.table import Table
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.samples import (
    make_arrow_table,
    at,
    make_df,
    messages,
    payload,
    write_data_folder,
)
from tests.shuffles import count_input_records

BATCH_FILE = "sensor_batch_1.parquet"


@pytest.fixture
def plant(tmp_path) -> Path:
    """Create a directory with one pending batch file, one stage file and one message, all for sensor `a`."""
    for folder in ("landing", "stage"):
        (tmp_path / folder).mkdir()
    (tmp_path / "landing" / BATCH_FILE).write_text("rows")
    (tmp_path / "stage" / "1.csv").write_text(f"header\na,m,1,{at(0)}\na,m,2,{at(1)}\n")
    write_data_folder(
        tmp_path, sensor_messages=[(0, 0, at(0), None, payload("a", 95, at(0), "m"))]
    )
    return tmp_path


def make_scheduled_run(spark, root: Path) -> ScheduledPipeline:
    messages_sql = build_table_sql(str(root), "sensor_messages")
    return ScheduledPipeline(
        spark,
        root / "landing",
        root / "stage",
        messages_sql,
        root / "home",
        f"test_{uuid4().hex}_",
    )


def test_run_is_noop_without_batch_file(spark, plant):
    (plant / "landing" / BATCH_FILE).rename(plant / "landing" / "other.parquet")
    assert not make_scheduled_run(spark, plant).run(at(30), NO_WAIT_POLLING)
    assert not (plant / "home").exists()


def test_run_resumes_idempotently_after_interruption_at_each_step(spark, plant, caplog):
    for minute, name in enumerate(
        ["upload", "load_staging", "snapshot", "build_models", "clear_landing"],
        start=30,
    ):
        pipeline = make_scheduled_run(spark, plant)

        def run_step_then_interrupt(claim, step=getattr(pipeline, name)):
            step(claim)
            raise InterruptedError

        setattr(pipeline, name, run_step_then_interrupt)
        with pytest.raises(InterruptedError):
            pipeline.run(at(minute), NO_WAIT_POLLING)

    pipeline = make_scheduled_run(spark, plant)
    with caplog.at_level(logging.WARNING, "gaugeline"):
        assert pipeline.run(at(60), NO_WAIT_POLLING)
    assert "Row counts differ by 1" in caplog.text
    assert pipeline.loader.staging.read().count() == 2
    assert_rows_equal(
        pipeline.warehouse.read("sensor_analytics"),
        [("a", "m", 95.0, "CRITICAL", 1, at(30), at(30))],
    )
    assert [path.parent.name for path in sorted(plant.rglob(BATCH_FILE))] == [
        "archive",
        "curated",
        "raw",
    ]
    assert not pipeline.run(at(90), NO_WAIT_POLLING)


def test_file_arriving_mid_run_is_deferred_to_next_run(spark, plant):
    pipeline = make_scheduled_run(spark, plant)
    pipeline.check = lambda claim: (
        plant / "landing" / "sensor_batch_2.parquet"
    ).write_text("rows")
    pipeline.run(at(30), NO_WAIT_POLLING)
    assert [path.name for path in (plant / "landing").iterdir()] == [
        "sensor_batch_2.parquet"
    ]

    (plant / "stage" / "2.csv").write_text(f"header\na,m,3,{at(40)}\n")
    write_data_folder(
        plant, sensor_messages=[(0, 1, at(40), None, payload("a", 80, at(40), "m"))]
    )
    pipeline = make_scheduled_run(spark, plant)
    pipeline.run(at(60), NO_WAIT_POLLING)
    assert_rows_equal(
        pipeline.warehouse.read("sensor_analytics"),
        [("a", "m", 80.0, "WARNING", 2, at(30), at(60))],
    )


def test_views_reflect_source_changes_and_tables_survive_failed_rebuild(
    spark, plant, stop_before_commit
):
    warehouse = Warehouse(spark, plant / "warehouse", f"test_{uuid4().hex}_")
    sources = [
        build_table_sql(str(plant), name)
        for name in ("sensor_messages", "sensor_history")
    ]
    warehouse.build(*sources)
    assert warehouse.read("document_sensors").schema == schemas.DOCUMENT_SENSOR

    write_data_folder(
        plant,
        sensor_messages=[
            (0, n, at(n), None, payload(f"s{n}", n, at(-n), "m")) for n in range(3)
        ],
    )
    assert (
        warehouse.read("bronze_readings").count(),
        warehouse.read("silver_readings").count(),
    ) == (3, 1)
    stop_before_commit("silver_readings")
    with pytest.raises(InterruptedError):
        warehouse.build(*sources)
    assert_rows_equal(warehouse.read("silver_readings").select("sensor_id"), [("a",)])

    warehouse.build(*sources, full_refresh=True)
    assert_rows_equal(
        spark.sql(f"SELECT * FROM {warehouse.name('metric_health_summary')}"),
        [("m", 1.0, 3, at(0))],
    )


def test_silver_is_aggregated_and_validated_without_rescanning(spark, plant, caplog):
    rows = [(0, n, at(n), None, payload("a", n or None, at(n))) for n in range(1000)]
    write_data_folder(plant, sensor_messages=rows)
    pipeline = make_scheduled_run(spark, plant)
    with caplog.at_level(logging.WARNING, "gaugeline"):
        records_read = count_input_records(
            spark, lambda: pipeline.run(at(30), NO_WAIT_POLLING)
        )
    # One scan for the models and a second for the arrival timestamps.
    assert len(rows) <= records_read < 2.1 * len(rows)
    assert "not_null_metric_value: 1 of 1000 rows fail" in caplog.messages
    assert_rows_equal(
        pipeline.warehouse.read("sensor_metric_summary"),
        [("a", "VIBRATION", 1000, 500.0, 999.0, 909)],
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_summaries_and_checks_handle_nulls_duplicates_and_empty_input(
    spark, tmp_path, odd_data, is_empty
):
    data_dir = write_data_folder(tmp_path) if is_empty else odd_data
    sql = load_reference_sql()
    checked_rows = []
    warehouse = Warehouse(spark, tmp_path / "warehouse", f"test_{uuid4().hex}_")
    sources = [
        build_table_sql(data_dir, name)
        for name in ("sensor_messages", "sensor_history")
    ]
    warehouse.build(*sources, check_silver=lambda df: checked_rows.extend(df.collect()))
    assert_rows_equal(checked_rows, warehouse.read("silver_readings"))
    for model in (
        "silver_readings",
        "sensor_metric_summary",
        "hourly_metric_stats",
        "hourly_sensor_stats",
    ):
        assert_matches_sql(warehouse.read(model), sql[model], data_dir)


def test_late_load_updates_hourly_stats_exactly_once(
    spark, tmp_path, stop_before_commit
):
    rows = [
        ("a", "m (C)", 1.0, at(0), None, at(0)),
        ("a", "M", 3.0, at(59), None, at(3000)),
    ]
    stats = HourlyStatsTable(spark, tmp_path / "stats").refresh(
        make_df(spark, rows[:1], schemas.STAGED_READING)
    )
    staged = make_df(spark, rows, schemas.STAGED_READING)
    stop_before_commit("stats")
    with pytest.raises(InterruptedError):
        stats.refresh(staged)
    assert stats.applied_loads() == [date(2024, 3, 9)]
    stats.refresh(staged).refresh(staged)
    assert_rows_equal(
        stats.read(), [("a", "M", at(0), 2.0, 3.0, 1.0, 2, 2, date(2024, 3, 11))]
    )


def test_freshness_check_warns_instead_of_failing_after_hour_without_messages(
    spark, caplog
):
    with caplog.at_level(logging.INFO, "gaugeline"):
        report = checks.check_freshness(messages(spark, [None]), [at(59), at(60)])
    assert_rows_equal(report, [(at(59), 1, True), (at(60), 0, False)])
    assert [record.levelname for record in caplog.records] == ["INFO", "WARNING"]


def test_refresh_handles_partially_loaded_day(spark, tmp_path):
    rows = [
        ("a", "M", float(minute), at(0), None, at(minute))
        for minute in (30, 60, 90, 1500)
    ]
    stats = HourlyStatsTable(spark, tmp_path / "stats")
    for row_count, load_count in [(1, 1), (3, 1), (3, 1), (4, 2)]:
        stats.refresh(make_df(spark, rows[:row_count], schemas.STAGED_READING))
        assert_rows_equal(
            stats.read().select("reading_count", "load_count"),
            [(row_count, load_count)],
        )


def test_cli_ingests_recorded_stream_and_batch_files_into_catalog(spark, plant, capsys):
    def run_cli(*args: object) -> None:
        cli.main([str(arg) for arg in args], spark)

    def ingest_message(offset: int, sensor: str) -> None:
        message = (0, offset, at(0), None, payload(sensor, 95, at(0), "m"))
        parquet.write_table(
            make_arrow_table([message], schemas.MESSAGE),
            plant / "topic" / f"{offset}.parquet",
        )
        run_cli(
            "stream",
            "landing",
            "--once",
            "--recording",
            plant / "topic",
            "--home",
            plant / "stream",
        )

    (plant / "topic").mkdir()
    ingest_message(0, "a")
    (plant / "landing" / "sensor_batch_2.csv").write_text("header\na,1,2,3,\n")
    batch_args = ["--landing", plant / "landing", "--at", at(30)]
    run_cli(
        "convert",
        *batch_args,
        "--home",
        plant / "conversion",
        "--archive",
        plant / "done",
    )
    run_cli(
        "run",
        *batch_args,
        "--stage",
        plant / "stage",
        "--stream-home",
        plant / "stream",
        "--home",
        plant / "home",
    )
    assert_rows_equal(
        spark.table("rpt_schema.sensor_analytics"),
        [("a", "m", 95.0, "CRITICAL", 1, at(30), at(30))],
    )
    assert (plant / "done" / "sensor_batch_2.csv").exists() and not list(
        (plant / "landing").iterdir()
    )
    for subdir in ("lake/raw", "lake/curated", "archive"):
        assert parquet.read_table(plant / "home" / subdir / "sensor_batch_2.parquet")[
            "pressure"
        ].to_pylist() == [3.0]

    ingest_message(1, "b")
    assert_rows_equal(
        spark.table("stg_schema.bronze_readings").select("sensor_id"), [("a",), ("b",)]
    )
    quality.count_recent_arrivals(
        spark.table("stg_schema.sensor_messages"), [at(30)]
    ).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*day#\d+ >= 2024-03-08", capsys.readouterr().out
    )

    run_cli("retain", "--home", plant / "home", "--before", at(60))
    run_cli("repair-history", "--home", plant / "home")
    assert_rows_equal(
        Table(spark, plant / "home/staging/cold").read().select("metric_value"),
        [(1.0,)],
    )
    assert spark.table("rpt_schema.sensor_history").count() == 1

    run_cli("query", "live_feed", plant, "--output", plant / "feed")
    assert parquet.read_table(plant / "feed")["current_value"].to_pylist() == [95.0]
    run_cli("list")
    assert "sensor_analytics" in capsys.readouterr().out

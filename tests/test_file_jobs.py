"""Test file jobs across multiple runs, interruptions and retries. All files and their errors are synthetic."""

import logging
import threading
from datetime import timedelta
from pathlib import Path

import pytest
from pyarrow import parquet

from gaugeline import schemas
from gaugeline.jobs import intake, lake
from gaugeline.jobs.conversion import CsvToParquetJob
from gaugeline.jobs.restatement import RestatementJob
from gaugeline.jobs.retention import StagingRetention
from gaugeline.jobs.staging import StageLoader
from gaugeline.operators import silver
from gaugeline.plans.ingestion import queries
from gaugeline.sources.batch_files import read_batch_files
from gaugeline.sources.deliveries import DropFolder
from gaugeline.storage import folders
from gaugeline.storage.folders import Folder, list_files
from gaugeline.storage.ledger import NO_WAIT_POLLING, PollingPolicy
from gaugeline.storage.table import Step, Table
from tests.comparison import assert_rows_equal
from tests.samples import (
    LONG_NAME,
    NAN,
    make_arrow_table,
    at,
    make_df,
    write_data_folder,
)


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def list_file_names(folder: Path) -> list[str]:
    return sorted(path.name for path in folder.iterdir())


def test_csv_files_are_deleted_only_after_commit(spark, tmp_path, stop_before_commit):
    def deliver_file(name: str, content: str) -> None:
        drop_folder.deliver_text(
            make_df(spark, [(name, None, content)], schemas.DELIVERY)
        )

    def read_converted_rows() -> list[tuple]:
        df = read_batch_files(spark, drop_folder.folder, pathGlobFilter="*.parquet")
        return df.select("temperature", "processed_at").collect()

    drop_folder = DropFolder(spark)
    deliver_file("sensor_batch_1.csv", "header\na,1,2,3,soon\nb,ERR,2,3,\n")
    deliver_file("notes.txt", "")
    job = CsvToParquetJob(spark, drop_folder.folder, tmp_path)
    stop_before_commit("quarantine")
    with pytest.raises(InterruptedError):
        job.run(at(0), drop_folder.discard)
    assert drop_folder.folder.has("sensor_batch_1.csv")

    job.run(at(1), drop_folder.discard)
    assert read_converted_rows() == [(1.0, at(0))]
    deliver_file("sensor_batch_1.csv", "header\na,4,,,\n")
    for minute in (2, 3):
        job.run(at(minute), drop_folder.discard)
    assert list_file_names(Path(drop_folder.folder.path)) == [
        "notes.txt",
        "sensor_batch_1.parquet",
    ]
    assert read_converted_rows() == [(4.0, at(2))]
    assert_rows_equal(
        job.quarantine.read(),
        [("sensor_batch_1.csv", 3, "bad_value", "b,ERR,2,3,", at(0))],
    )
    assert_rows_equal(job.report(), [("sensor_batch_1.parquet", 2, at(2), 0)])


def test_stage_files_load_atomically_and_only_once(
    spark, tmp_path, landing, stop_before_commit, caplog
):
    def run_loader(minute: int) -> StageLoader:
        loader = StageLoader(spark, landing, tmp_path / "home")
        loader.run(at(minute))
        return loader

    (landing / "good.csv").write_text("header\na,m,1,\na,m,1,\n")
    (landing / "bad.csv").write_text("header\nb,m,2,\nb,m,2,never\n")
    stop_before_commit("readings")
    with pytest.raises(InterruptedError):
        run_loader(0)
    with caplog.at_level(logging.WARNING, "gaugeline"):
        run_loader(1)
    assert "Rejected 1 of 2 files" in caplog.text

    for name in ("good.csv", "bad.csv", "later [1].csv"):
        (landing / name).write_text("header\nc,m,3,\n")
    loader = run_loader(2)
    loaded_df = loader.staging.read().select(
        "metric_value", "metadata_filename", "load_timestamp"
    )
    assert_rows_equal(
        loaded_df,
        [
            (1.0, "good.csv", at(0)),
            (1.0, "good.csv", at(0)),
            (3.0, "later [1].csv", at(2)),
        ],
    )
    assert_rows_equal(loader.errors.read(), [("bad.csv", 3, "bad_time", "b,m,2,never")])


def test_ingestion_polls_for_files_and_times_out_cleanly(spark, tmp_path, landing):
    job = intake.FileIngestionJob(
        spark, landing, tmp_path / "archive", tmp_path / "home"
    )
    (landing / "SENSOR_BATCH_1.CSV").touch()
    assert (
        job.run(
            at(0),
            PollingPolicy(timedelta(milliseconds=100), timedelta(milliseconds=20)),
        )
        == 0
    )
    assert list_file_names(tmp_path) == ["landing"]

    threading.Timer(0.3, (landing / "sensor_batch_1.csv").touch).start()
    assert (
        job.run(at(1), PollingPolicy(timedelta(seconds=30), timedelta(milliseconds=20)))
        == 1
    )
    assert list_file_names(tmp_path / "archive") == ["sensor_batch_1.csv"]


def test_interrupted_archiving_resumes_and_skips_redelivered_files(
    spark, tmp_path, landing, monkeypatch
):
    def archive_one_then_fail(source, files, archive):
        source.move(min(files.collect()).stored_name, archive)
        raise InterruptedError

    job = intake.FileIngestionJob(
        spark, landing, tmp_path / "archive", tmp_path / "home"
    )
    names = [f"sensor_batch_{i}.csv" for i in range(3)]
    for name in names:
        (landing / name).write_bytes(b"header\r\n\r\nline")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(intake, "archive_files", archive_one_then_fail)
        job.run(at(0), NO_WAIT_POLLING)

    (landing / names[2]).write_text("delivered again, and never read")
    job.run(at(1), NO_WAIT_POLLING)
    assert (list_file_names(tmp_path / "archive"), list_file_names(landing)) == (
        names[:2],
        names[2:],
    )
    assert_rows_equal(job.report(), [(name, "archived", at(0), 2) for name in names])


def test_archive_retains_every_version_of_a_file(spark, tmp_path, landing):
    source = Folder.at(spark, landing)
    archive = Folder.at(spark, tmp_path / "archive")
    for content in ("first", "second"):
        (landing / "sensor_batch_1.csv").write_text(content)
        intake.archive_files(source, list_files(spark, source), archive)
    assert [archive.read_text(entry.stored_name) for entry in archive.files()] == [
        "second"
    ]
    assert sorted(
        path.read_text() for path in (tmp_path / "archive").rglob("*.csv")
    ) == ["first", "second"]


def test_upload_overwrites_same_named_files_and_completes_on_retry(
    spark, tmp_path, landing
):
    zones = [tmp_path / zone for zone in lake.ZONES]
    for name in ("a.parquet", "b.parquet", "c.PARQUET"):
        (landing / name).write_text("new")
    zones[0].mkdir()
    for name in ("a.parquet", "earlier.parquet"):
        (zones[0] / name).write_text("older and longer")
    lake.upload(
        spark, Folder.at(spark, landing), [Folder.at(spark, zone) for zone in zones]
    )
    raw, curated = (
        {path.name: path.read_text() for path in zone.iterdir()} for zone in zones
    )
    assert curated == {"a.parquet": "new", "b.parquet": "new"}
    assert raw == curated | {"earlier.parquet": "older and longer"}


def test_compaction_preserves_rows(
    spark, tmp_path, odd_tables, odd_data, stop_before_commit
):
    latest_df = silver.filter_latest_versions(
        make_df(spark, odd_tables["wide_readings"], schemas.WIDE_READING)
    )
    zone = DropFolder(spark).deliver_parquet(latest_df).folder
    compacted = lake.compact(spark, zone, tmp_path / "compacted")
    stop_before_commit("compacted")
    with pytest.raises(InterruptedError):
        lake.compact(spark, zone, tmp_path / "compacted")
    assert_rows_equal(compacted.read().drop("reading_date"), latest_df)
    assert_rows_equal(
        lake.compact(spark, zone, tmp_path / "compacted").read().drop("reading_date"),
        latest_df,
    )

    rows_by_date = {}
    for row in latest_df.withColumn("time", silver.reading_time()).collect():
        rows_by_date.setdefault(row.time and row.time.date(), []).append(row)
    expected = [
        (
            day,
            len(rows),
            len({row.file_name for row in rows}),
            len({row.sensor_id for row in rows} - {None}),
            1,
        )
        for day, rows in rows_by_date.items()
    ]
    assert_rows_equal(queries.lake_compaction(spark, odd_data), expected)


def test_compaction_splits_large_partition_into_multiple_files(
    spark, tmp_path, landing
):
    for file_index in range(12):
        rows = [
            (f"s{file_index}-{row_index}", row_index / 7, None, None, str(at(0)))
            for row_index in range(2000)
        ]
        parquet.write_table(
            make_arrow_table(rows, schemas.BATCH_FILE_ROW),
            landing / f"{file_index}.parquet",
        )
    compacted = lake.compact(
        spark, Folder.at(spark, landing), tmp_path / "compacted", file_bytes=100_000
    )
    summary = lake.summarize_date_partitions(compacted).first()
    assert (summary.row_count, summary.source_files) == (24_000, 12)
    assert 1 < summary.stored_files <= 12


def test_list_files_fetches_metadata_in_parallel(spark, landing):
    files = [landing / f"{i}.csv" for i in range(40)]
    for size, path in enumerate(
        [*files, landing / "_hidden.csv", landing / "other.txt"]
    ):
        path.write_text("x" * size)
    (landing / "folder.csv").mkdir()
    listing = (
        list_files(spark, Folder.at(spark, landing), "*.csv")
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    expected = [
        (path.name, path.stat().st_size, path.stat().st_mtime_ns) for path in files
    ]
    assert sorted(row[:3] for row in listing) == sorted(expected)
    assert len({row[3] for row in listing}) > 1


def test_paginated_listing_loads_each_file_once(spark, tmp_path, landing, monkeypatch):
    monkeypatch.setattr(folders, "LISTING_PAGE", 7)
    loader = StageLoader(spark, landing, tmp_path / "home")
    for run, file_ids in enumerate([range(40), range(30, 65), []]):
        for file_id in file_ids:
            (landing / f"{file_id}.csv").write_text(f"header\na,m,{file_id},\n")
        loader.run(at(run))
    expected = [
        (float(file_id), f"{file_id}.csv", at(file_id >= 40)) for file_id in range(65)
    ]
    assert_rows_equal(
        loader.staging.read().select(
            "metric_value", "metadata_filename", "load_timestamp"
        ),
        expected,
    )


def test_file_replaced_before_retry_is_rejected(
    spark, tmp_path, landing, stop_before_commit
):
    for name in ("kept.csv", "replaced.csv"):
        (landing / name).write_text("header\na,m,1,\n")
    loader = StageLoader(spark, landing, tmp_path / "home")
    for attempt in range(2):
        stop_before_commit("readings")
        with pytest.raises(InterruptedError):
            loader.run(at(attempt))
        (landing / "replaced.csv").write_text("header\nb,m,2,\nb,m,ERR,\n")
    assert_rows_equal(
        loader.run(at(2)).staging.read().select("metadata_filename"), [("kept.csv",)]
    )
    assert_rows_equal(loader.errors.read(), [("replaced.csv", 1, "replaced", None)])


def test_only_lf_and_crlf_end_lines_and_long_file_names_load(spark, tmp_path):
    stage_files = [
        ("cut.csv", at(0), f"header\r\na,m,1,{at(0)}\r"),
        (LONG_NAME, at(0), "header\r\nb,m,2,\r\n"),
    ]
    batch_files = [
        ("sensor_batch_cr.csv", at(0), "header\n\r"),
        ("sensor_batch_mark.csv", at(0), "\ufeff\nline\r\n\r\n"),
    ]
    data_dir = write_data_folder(
        tmp_path, stage_files=stage_files, batch_files=batch_files
    )
    assert_rows_equal(
        queries.stage_bulk_load(spark, data_dir), [("b", "m", 2.0, None, LONG_NAME)]
    )
    assert_rows_equal(
        queries.stage_load_errors(spark, data_dir),
        [("cut.csv", 2, "bad_time", f"a,m,1,{at(0)}\r")],
    )
    assert_rows_equal(
        queries.file_intake_archive(spark, data_dir, [at(1)]).select("line_count"),
        [(2,), (2,)],
    )


def test_correction_restates_affected_hours_once_across_retries(
    spark, tmp_path, stop_before_commit
):
    def load_batch(batch_id: int, *rows: tuple) -> None:
        wide_rows = [
            (sensor_id, value, None, None, str(time), at(batch_id), name)
            for name, sensor_id, value, time in rows
        ]
        job.load(
            make_df(spark, wide_rows, schemas.WIDE_READING), Step("load", batch_id)
        )

    job = RestatementJob(spark, tmp_path)
    other_day = at(3000)
    load_batch(
        0,
        ("x", "a", 90.0, at(1)),
        ("y", "a", 70.0, at(2)),
        ("z", "b", 1.0, at(0)),
        ("y", "c", 2.0, other_day),
    )
    rows_before = job.gold.read().collect()
    uris_before = set(job.gold.uris())
    corrections = ("x", "a", 80.0, at(1)), ("z", "b", NAN, at(0))
    for table in ("restated", "staging", "gold"):
        stop_before_commit(table)
        with pytest.raises(InterruptedError):
            load_batch(1, *corrections)
        assert_rows_equal(job.gold.read(), rows_before)
    for _ in range(2):
        load_batch(1, *corrections)
    assert len(uris_before.intersection(job.gold.uris())) == 1
    expected = [
        ("a", at(0), 75.0, 80.0, 70.0, 2, "NORMAL", 2, "CRITICAL"),
        ("b", at(0), None, None, None, 0, None, 1, "NORMAL"),
        ("c", other_day, 2.0, 2.0, 2.0, 1, "NORMAL", 1, "NORMAL"),
    ]
    assert_rows_equal(job.report().drop("metric_name"), expected)


def test_retention_preserves_rows_when_load_occurs_before_retry(
    spark, tmp_path, stop_before_commit
):
    def make_staged_df(*minutes: int):
        return make_df(
            spark,
            [("a", "m", float(n), at(n), None, at(n)) for n in minutes],
            schemas.STAGED_READING,
        )

    staging = Table(spark, tmp_path / "staging").replace(make_staged_df(1, 1, 2))
    retention = StagingRetention(staging, tmp_path)
    stop_before_commit("staging")
    with pytest.raises(InterruptedError):
        retention.run(at(10))
    staging.append(make_staged_df(10))
    tiers_df = (
        retention.run(at(10)).run(at(10)).tiers(at(10)).select("metric_value", "tier")
    )
    assert_rows_equal(
        tiers_df, [(1.0, "cold"), (1.0, "cold"), (2.0, "pinned"), (10.0, "recent")]
    )
    tiers_df = retention.run(at(11)).tiers(at(11)).select("metric_value", "tier")
    assert_rows_equal(
        tiers_df, [(1.0, "cold"), (1.0, "cold"), (2.0, "cold"), (10.0, "pinned")]
    )

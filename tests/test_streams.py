"""Streaming jobs must produce the same result regardless of micro-batch boundaries or where they are interrupted."""

import json
import logging
import threading
from datetime import timedelta
from itertools import groupby
from pathlib import Path

import pytest
from pyarrow import parquet

from gaugeline import schemas
from gaugeline.functions.times import EPOCH
from gaugeline.operators import bronze, gold, silver
from gaugeline.plans import load_reference_sql
from gaugeline.plans.periods import PERIOD_START, RUN_TIME
from gaugeline.plans.streams import queries
from gaugeline.sources import topic as topics
from gaugeline.sources.topic import Replay, read_recorded_stream
from gaugeline.storage.table import Step, Table
from gaugeline.streaming.activity import ArrivalMonitorJob
from gaugeline.streaming.alerts import HealthChangeAlertJob, HeatVibrationAlertJob
from gaugeline.streaming.current_state import LiveFeedJob
from gaugeline.streaming.landing import MESSAGE_METADATA, LandingJob, LandingToGoldJob
from gaugeline.streaming.readings import SilverDedupJob, HourlyFactsJob
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.samples import make_arrow_table, at, make_df, messages, payload
from tests.shuffles import count_input_records, count_shuffled_records

REFERENCE_SQL = load_reference_sql()


class FakeTopic:
    """A file-backed topic that writes one Parquet file per `send` call."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.stream = read_recorded_stream(spark, folder)

    def send(self, rows: list[tuple]) -> None:
        temp_file = self.folder / ".unfinished"
        parquet.write_table(make_arrow_table(rows, schemas.MESSAGE), temp_file)
        temp_file.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")


@pytest.fixture
def topic(spark, tmp_path) -> FakeTopic:
    return FakeTopic(spark, tmp_path / "topic")


def split_into_batches(rows: list[tuple]) -> list[list[tuple]]:
    return [rows[:600], rows[600:-15], rows[-15:]]


def in_sending_order(rows: list[tuple]) -> list[list[tuple]]:
    first, second, third = split_into_batches(
        sorted(rows, key=lambda row: (row[2], row[0], row[1]))
    )
    return [first, second + first[-40:], third]


def by_day(rows: list[tuple]) -> list[list[tuple]]:
    return [
        list(day_rows)
        for _, day_rows in groupby(
            sorted(rows, key=lambda row: row[2]), key=lambda row: row[2].date()
        )
    ]


def make_arrival_monitor(spark, job_dir) -> ArrivalMonitorJob:
    return ArrivalMonitorJob(spark, job_dir, PERIOD_START, RUN_TIME)


def test_missing_recording_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_recorded_stream(spark, tmp_path / "mistyped")


def parse_json_object(text: str | None) -> dict | None:
    try:
        return parsed if isinstance(parsed := json.loads(text), dict) else None
    except (TypeError, ValueError):
        return None


def test_landed_records_match_source_messages(spark, odd_tables, odd_data):
    expected = {
        (partition, offset): (
            "sensor_stream",
            (sent_at - EPOCH) // timedelta(milliseconds=1),
            key,
            len(content),
            content,
        )
        for partition, offset, sent_at, key, text in odd_tables["sensor_messages"]
        if (content := parse_json_object(text)) is not None
    }
    landed = queries.stream_landing(spark, odd_data).collect()
    assert len(landed) == len(expected)
    assert {
        row[:2]: (*row[2:-1], json.loads(row.record_content)) for row in landed
    } == expected


def test_each_message_is_routed_to_exactly_one_table(
    spark, tmp_path, topic, odd_tables
):
    rows = [
        (9, 0, at(0), None, '{"sensor_id": "first", "sensor_id": "last"}'),
        *odd_tables["sensor_messages"],
    ]
    job = LandingToGoldJob(spark, tmp_path / "home")
    for batch in (rows[:800], rows[500:]):
        topic.send(batch)
        job.catch_up(topic.stream)
    distinct_df = make_df(spark, set(rows), schemas.MESSAGE)
    assert_rows_equal(
        job.dead_letters.read().drop("day"),
        {row for row in rows if parse_json_object(row[-1]) is None},
    )
    malformed_df = bronze.quarantine(distinct_df).filter("reason LIKE 'bad%'")
    assert_rows_equal(
        job.quarantine.read().select("message_offset", "fault"),
        malformed_df.select("message_offset", "reason"),
    )
    assert_rows_equal(job.silver.read(), silver.messages_to_silver(distinct_df))
    assert_rows_equal(
        silver.messages_to_silver(spark.sql(job.records.select_sql())),
        job.silver.read(),
    )


def test_lateness_is_determined_by_each_messages_create_time(spark, tmp_path, topic):
    just_late = at(120) + timedelta(microseconds=1)
    timestamps = [(at(0), at(99_999)), (at(120), at(0)), (just_late, at(59))]
    job = HourlyFactsJob(spark, tmp_path / "home")
    for offset, (sent_at, event_time) in enumerate(timestamps):
        topic.send([(0, offset, sent_at, None, payload("s", offset, event_time))])
        job.catch_up(topic.stream)
    assert_rows_equal(job.read().select("max_value"), [(0.0,), (1.0,)])
    assert_rows_equal(job.late.read().select("create_time"), [(just_late,)])


def test_idle_partition_is_reported_only_after_check_time(
    spark, tmp_path, topic, caplog
):
    job = ArrivalMonitorJob(
        spark, tmp_path / "home", first=at(30), last=at(600), clock=lambda: at(0)
    )
    with caplog.at_level(logging.WARNING, "gaugeline"):
        topic.send([(0, 0, at(1)), (1, 0, at(1)), (0, 1, at(61))])
        job.catch_up(topic.stream)
        assert not caplog.messages
        topic.send([(0, 2, at(91))])
        job.catch_up(topic.stream)
    assert caplog.messages == [
        f"1 partitions were silent at 1 checks in all, the last at {at(90)}"
    ]


def test_running_query_processes_messages_as_they_arrive(spark, tmp_path, topic):
    job = LiveFeedJob(spark, tmp_path / "home")
    query = job.start(topic.stream, every=timedelta(milliseconds=200))
    try:
        for offset in range(2):
            topic.send([(0, offset, at(0), None, payload("s", 1, at(0)))])
            query.processAllAvailable()
            assert job.read().count() == offset + 1
    finally:
        query.stop()


def test_duplicates_are_detected_after_compaction(spark, tmp_path, topic):
    job = SilverDedupJob(spark, tmp_path / "home")
    for offset, value in enumerate([1, 2, 1]):
        topic.send([(0, offset, at(offset), None, payload("s", value, at(0)))])
        job.catch_up(topic.stream).compact(min_writes=2)
    assert len(job.silver.uris()) == 1
    assert_rows_equal(job.read().select("metric_value"), [(1.0,), (2.0,)])


def test_idle_topic_is_reported_once_per_check(spark, tmp_path, topic, caplog):
    def collect_warnings_at(minute: int) -> list[str]:
        caplog.clear()
        with caplog.at_level(logging.WARNING, "gaugeline"):
            ArrivalMonitorJob(
                spark, tmp_path / "home", at(0), at(180), clock=lambda: at(minute)
            ).catch_up(topic.stream)
        return caplog.messages

    assert collect_warnings_at(1) == [
        f"No message at all had arrived by the check at {at(0)}"
    ]
    topic.send([(0, 0, at(1))])
    assert collect_warnings_at(90) == []
    assert collect_warnings_at(121) == [
        f"1 partitions were silent at 2 checks in all, the last at {at(120)}"
    ]
    assert collect_warnings_at(150) == []
    assert collect_warnings_at(9999) == [
        f"1 partitions were silent at 2 checks in all, the last at {at(180)}"
    ]


def test_follow_calls_on_idle_when_stream_is_idle(spark, tmp_path, topic):
    job = LiveFeedJob(spark, tmp_path / "home")
    idle_event = threading.Event()
    job.on_idle = idle_event.set
    thread = threading.Thread(
        target=job.follow, args=(topic.stream, timedelta(milliseconds=300))
    )
    thread.start()
    try:
        assert idle_event.wait(60)
    finally:
        for query in spark.streams.active:
            query.stop()
        thread.join()


def test_backlog_is_drained_in_bounded_micro_batches_and_matches_batch_decoding(
    spark, tmp_path, topic
):
    payloads = [
        payload(sensor, 1, at(0))
        for sensor in (17.0, 17, {"b": 1, "a": [1.50]}, 1e22, True)
    ]
    rows = [(0, offset, at(offset), None, text) for offset, text in enumerate(payloads)]
    for start in range(4):
        topic.send(rows[start : start + 2])
    job = LandingToGoldJob(spark, tmp_path / "home").catch_up(
        read_recorded_stream(spark, topic.folder, batch_bytes=1)
    )
    assert list(job.records.steps().values()) == [3]
    assert_rows_equal(
        job.read(),
        gold.sensor_metric_summary(
            silver.messages_to_silver(make_df(spark, rows, schemas.MESSAGE))
        ),
    )
    assert job.read().count() == len(payloads)


def test_unordered_recording_is_replayed_in_send_order(
    spark, tmp_path, odd_tables, odd_data
):
    replay = Replay.in_sending_order(
        make_df(spark, odd_tables["sensor_messages"], schemas.MESSAGE),
        batch_messages=500,
    )
    job = HealthChangeAlertJob(spark, tmp_path / "home").replay(replay)
    assert list(job.alerts.steps().values()) == [2]
    assert_matches_sql(job.read(), REFERENCE_SQL["stream_health_changes"], odd_data)


def make_messages_per_minute(count: int) -> list[tuple]:
    return [
        (0, offset, at(offset), None, payload("s", 99, at(offset)))
        for offset in range(count)
    ]


def apply_health_batch(
    job: HealthChangeAlertJob, rows: list[tuple], batch_id: int = 0
) -> None:
    job.apply(
        job.prepare(make_df(job.spark, rows, schemas.MESSAGE)), Step("test", batch_id)
    )


def test_readings_are_shuffled_once_for_alerts_and_state(spark, tmp_path):
    job = HealthChangeAlertJob(spark, tmp_path)
    rows = make_messages_per_minute(1000)
    assert (
        len(rows)
        <= count_shuffled_records(spark, lambda: apply_health_batch(job, rows))
        < 1.1 * len(rows)
    )
    assert_rows_equal(
        job.read(), [("s", "VIBRATION", at(0), "HEALTHY", "CRITICAL", 99.0)]
    )
    assert_rows_equal(job.accepted.read(), [("s", "VIBRATION", 99.0, at(999))])


def test_heavily_duplicated_message_is_deduplicated_before_shuffle(
    spark, tmp_path, tiny_blocks
):
    job = HealthChangeAlertJob(spark, tmp_path)
    rows = make_messages_per_minute(10) + make_messages_per_minute(1) * 2000
    assert (
        0
        < count_shuffled_records(spark, lambda: apply_health_batch(job, rows))
        < len(rows) / 10
    )
    assert_rows_equal(
        job.read(), [("s", "VIBRATION", at(0), "HEALTHY", "CRITICAL", 99.0)]
    )


def test_health_changes_match_reference_with_small_blocks_and_duplicates(
    spark, tmp_path, odd_tables, odd_data, tiny_blocks
):
    job = HealthChangeAlertJob(spark, tmp_path)
    for batch_id, rows in enumerate(in_sending_order(odd_tables["sensor_messages"])):
        apply_health_batch(job, rows, batch_id)
    assert_matches_sql(job.read(), REFERENCE_SQL["stream_health_changes"], odd_data)


def test_latest_reading_state_survives_ties_late_data_and_empty_batches(
    spark, tmp_path
):
    readings = [
        ("s", 99, 0),
        ("s", 95, 5),
        ("s", 80, 5),
        ("s", 10, 3),
        ("s", None, 9),
        (None, 80, 9),
    ]
    rows = [
        (None, offset, at(offset), None, payload(*fields, at(minute)))
        for offset, (*fields, minute) in enumerate(readings)
    ]
    later_rows = [
        (0, 0, at(7), None, payload("s", 80, at(4))),
        (0, 0, at(8), None, payload("s", -0.0, at(6))),
    ]
    job = HealthChangeAlertJob(spark, tmp_path)
    for batch_id, batch in enumerate(
        [[], [*rows, (0, 1, at(0), None, None)] * 2, [], later_rows]
    ):
        apply_health_batch(job, batch, batch_id)
    changes = job.read().selectExpr(
        "changed_at", "old_status", "new_status", "string(metric_value)"
    )
    assert_rows_equal(
        changes,
        [(at(0), "HEALTHY", "CRITICAL", "99.0"), (at(6), "CRITICAL", "HEALTHY", "0.0")],
    )


def capture_physical_plans(spark, action) -> list[str]:
    """Run `action` and return the physical plans of the SQL executions it triggers."""

    def list_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        recent = store.executionsList(max(store.executionsCount() - 50, 0), 50)
        return [recent.apply(i) for i in range(recent.size())]

    last_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    action()
    return [
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > last_id
    ]


def test_replay_batch_is_split_across_multiple_files(spark, monkeypatch):
    monkeypatch.setattr(topics, "FILE_MESSAGES", 20, raising=False)
    replay = Replay.in_sending_order(
        make_df(spark, make_messages_per_minute(190), schemas.MESSAGE),
        batch_messages=100,
    )
    batch_dirs = sorted(Path(replay._pending.path).glob("turn=*"))
    batches = [
        [
            parquet.read_table(file)["message_offset"].to_pylist()
            for file in path.glob("part-*")
        ]
        for path in batch_dirs
    ]
    assert len(batches) == 2 and all(
        len(file_offsets) <= 20 for batch in batches for file_offsets in batch
    )
    assert [offset for batch in batches for offset in sorted(sum(batch, []))] == list(
        range(190)
    )


def capture_cached_columns(monkeypatch, job, batch_df) -> set[str]:
    original_persist = type(batch_df).persist
    columns = set()

    def spy_persist(df):
        if not df.isEmpty():
            columns.update(df.columns)
        return original_persist(df)

    monkeypatch.setattr(type(batch_df), "persist", spy_persist)
    job.apply(batch_df, Step("test"))
    return columns


def test_replay_by_day_does_not_sort(spark, odd_tables):
    plans = capture_physical_plans(
        spark,
        lambda: Replay.by_day(
            make_df(spark, odd_tables["sensor_messages"], schemas.MESSAGE)
        ),
    )
    assert plans and not any("Sort" in plan for plan in plans)


def read_variant_field_names(folder: Path) -> set[str]:
    file_schemas = map(parquet.read_schema, folder.rglob("*.parquet"))
    return {
        field.name
        for schema in file_schemas
        for field in schema.field("record_content").type
    }


def test_landed_variants_are_stored_unshredded(spark, tmp_path, topic):
    payloads = [
        "{}",
        '{"a": null, "b": {"c": 1, "d": 2}}',
        '{"a": 1, "a": 1e999, "": [], "\\"": 0}',
    ]
    topic.send(
        [
            *make_messages_per_minute(20),
            *((1, offset, at(0), None, text) for offset, text in enumerate(payloads)),
        ]
    )
    landed = LandingJob(spark, tmp_path / "home").catch_up(topic.stream).read()
    assert read_variant_field_names(tmp_path / "home/records") == {"metadata", "value"}
    assert_rows_equal(
        landed.filter("partition_id = 1").select("message_offset", "field_count"),
        [(0, 0), (1, 2), (2, 3)],
    )


def test_gold_job_stores_unshredded_variants_and_deduplicates_redeliveries(
    spark, tmp_path, topic
):
    job = LandingToGoldJob(spark, tmp_path / "home")
    rows = make_messages_per_minute(20)
    for batch in (rows[:12], rows[8:]):
        topic.send(batch)
        job.catch_up(topic.stream)
    assert read_variant_field_names(tmp_path / "home/records") == {"metadata", "value"}
    assert_rows_equal(job.read(), [("s", "VIBRATION", 20, 99.0, 99.0, 20)])


def test_landing_caches_only_message_metadata(spark, tmp_path, monkeypatch):
    job = LandingToGoldJob(spark, tmp_path)
    batch_df = make_df(spark, make_messages_per_minute(5) * 2, schemas.MESSAGE)
    assert capture_cached_columns(monkeypatch, job, batch_df) == set(
        MESSAGE_METADATA.names
    )
    assert_rows_equal(job.read(), [("s", "VIBRATION", 5, 99.0, 99.0, 5)])


def test_landed_fields_match_fields_decoded_from_raw_json(spark, tmp_path):
    numbers = "0 -0 -0.0 0e0 -0e0 17 17.0 1.50 1e2 1e22 1e999 -1e999 -1e-999 0.1234567890123456789 9007199254740993"
    non_numbers = 'null true [1.50] {"b":1,"a":2} "" "x" "17.0" "-0.0" "1d" "Infinity" "\\u00e9\\n" "\\ud800"'
    values = [
        *numbers.split(),
        "9" * 45,
        "9" * 400,
        f"-0.{'0' * 30}",
        *non_numbers.split(),
        '"2024-03-01T00:00:00.5"',
    ]
    names = [
        "sensor_id",
        "metric_name",
        "metric_value",
        "status",
        "ingestion_timestamp",
    ]
    templates = [
        '{{"{0}": {1}}}',
        '{{"{0}": "first", "{0}": {1}, "SENSOR_ID": "other"}}',
    ]
    batch_df = messages(
        spark,
        [
            template.format(name, value)
            for template in templates
            for name in names
            for value in values
        ],
    )
    job = LandingJob(spark, tmp_path)
    job.apply(batch_df, Step("test"))
    string_casts = [f"string({name})" for name in ("message_offset", *names, "fault")]
    assert_rows_equal(
        job.records.read().selectExpr(*string_casts),
        bronze.decode(batch_df).selectExpr(*string_casts),
    )


def test_dead_letters_are_found_without_comparing_all_ids(spark, tmp_path, topic):
    # The last payload is synthetic and deliberately truncated.
    rows = [*make_messages_per_minute(1000), (1, 0, at(0), None, '{"sensor_id": ')]
    topic.send(rows)
    batch_df, job_a, job_b = spark.read.parquet(str(topic.folder)), *(
        LandingJob(spark, tmp_path / name) for name in "ab"
    )
    assert (
        len(rows)
        <= count_input_records(spark, lambda: job_a.apply(batch_df, Step("test")))
        < 3.1 * len(rows)
    )
    assert (
        len(rows)
        <= count_shuffled_records(spark, lambda: job_b.apply(batch_df, Step("test")))
        < 1.1 * len(rows)
    )
    assert_rows_equal(job_a.dead_letters.read().drop("day"), rows[-1:])
    assert (
        sum(
            parquet.read_metadata(file).num_rows
            for file in (tmp_path / "a/records").rglob("*.parquet")
        )
        == 1000
    )


def test_ids_and_timestamps_are_read_from_typed_columns_and_match_variant_metadata(
    spark, tmp_path
):
    rows = [
        (0, 2**40, EPOCH - timedelta(microseconds=1), "k", "{}"),
        (None, None, None, None, "{}"),
        *make_messages_per_minute(2),
    ]
    job = LandingJob(spark, tmp_path)
    assert job.read().isEmpty()
    job.apply(make_df(spark, rows * 2, schemas.MESSAGE), Step("test"))
    metadata_exprs = [
        f"variant_get(record_metadata, '$.{name}', 'bigint')"
        for name in ("partition", "offset", "CreateTime")
    ]
    assert_rows_equal(
        job.read().select(*schemas.MESSAGE_ID_COLUMNS, "create_ms"),
        job.records.read().selectExpr(*metadata_exprs),
    )
    assert "create_time" in job.read()._jdf.queryExecution().executedPlan().toString()
    assert "$.offset" not in job.read()._jdf.queryExecution().analyzed().toString()


def test_lookup_of_nearby_exceedances_avoids_broadcast_join(spark, tmp_path):
    job = HeatVibrationAlertJob(spark, tmp_path)
    new_df = job.excesses.add_new(
        job.prepare(make_df(spark, make_messages_per_minute(5), schemas.MESSAGE)),
        Step("test"),
    )
    nearby_df = job._surroundings(new_df)
    assert len(nearby_df.collect()) == 5
    assert "Broadcast" not in nearby_df._jdf.queryExecution().executedPlan().toString()

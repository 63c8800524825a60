from datetime import date
from types import SimpleNamespace

import pytest

from gaugeline.schemas import COUNT, DATE, TIME, build_schema
from gaugeline.sources.deliveries import DropFolder
from gaugeline.storage import table as tables
from gaugeline.storage.folders import FileEntry, Folder, decode_name, encode_name
from gaugeline.storage.scratch import get_scratch_root
from gaugeline.storage.table import Step, Table
from tests.comparison import assert_rows_equal
from tests.samples import FILE_STEMS, LONG_NAME, at, make_df

SCHEMA = build_schema(key=COUNT, value=COUNT, day=DATE)
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
ROWS = [(1, 10, MONDAY), (2, 20, TUESDAY), (None, 30, None)]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, tmp_path / "a [table]", SCHEMA, ["day"]).append(
        make_df(spark, ROWS, SCHEMA), Step("load", 1)
    )


def test_unwritten_table_reads_as_empty_only_with_declared_schema(spark, tmp_path):
    assert Table(spark, tmp_path, SCHEMA).read().collect() == []
    assert spark.sql(Table(spark, tmp_path, SCHEMA).select_sql()).schema == SCHEMA
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_append_is_idempotent_per_step_across_instances(spark, table):
    reopened = Table(spark, table.folder, partition_by=["day"])
    assert_rows_equal(
        reopened.append(make_df(spark, ROWS, SCHEMA), Step("load", 1)).read(), ROWS
    )
    reopened.append(make_df(spark, ROWS[:1], SCHEMA), Step("load", 2))
    assert_rows_equal(table.read(), ROWS + ROWS[:1])
    assert_rows_equal(spark.sql(table.select_sql()), ROWS + ROWS[:1])


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.replace(table.read().filter("key = 1"))
    assert_rows_equal(snapshot_df, ROWS)
    assert_rows_equal(table.read(), ROWS[:1])


def test_failed_writes_leave_table_unchanged(spark, table, stop_before_commit):
    with pytest.raises(Exception, match="broken row"):
        table.replace(table.read().filter("key = 1 OR raise_error('broken row')"))
    with pytest.raises(RuntimeError, match="instead of 7"):
        table.replace(table.read().limit(1), expected_rows=7)
    stop_before_commit("a [table]")
    with pytest.raises(InterruptedError):
        table.append(make_df(spark, ROWS, SCHEMA))
    assert_rows_equal(
        table.append(make_df(spark, ROWS[:1], SCHEMA)).read(), ROWS + ROWS[:1]
    )


def test_compaction_rewrites_only_partitions_with_multiple_writes(spark, table):
    table.append(make_df(spark, ROWS[:1], SCHEMA), Step("load", 2))
    uris_before = set(table.uris())
    assert_rows_equal(table.compact().read(), ROWS + ROWS[:1])
    assert (len(table.uris()), len(uris_before.intersection(table.uris()))) == (3, 2)
    assert table.has_applied(Step("load", 2))
    assert_rows_equal(table.read_last_written(), ROWS[:1])


@pytest.mark.parametrize("name", [*FILE_STEMS, LONG_NAME, "", ".", "..", "_x", "x.gz"])
def test_encoded_names_round_trip_through_folder_listing(spark, tmp_path, name):
    folder = Folder.at(spark, tmp_path)
    folder.write_text(encode_name(name), "")
    assert [decode_name(entry.stored_name) for entry in folder.files()] == [name]


def test_drop_folder_discard_prevents_path_traversal(spark, tmp_path):
    external_file = tmp_path / "keep.csv"
    external_file.write_text("")
    drop_folder = DropFolder(spark)
    path_to_root = "../" * drop_folder.folder.path.count("/")
    drop_folder.discard(
        spark.createDataFrame(
            [
                FileEntry(
                    f"{path_to_root}{external_file}",
                    0,
                    external_file.stat().st_mtime_ns,
                )
            ]
        )
    )
    assert external_file.exists()


def test_scratch_root_requires_shared_storage_outside_local_mode(monkeypatch):
    def make_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": "/tables"} | conf, sparkContext=context
        )

    monkeypatch.delenv("GAUGELINE_SCRATCH", raising=False)
    assert get_scratch_root(make_session("local[2]", {})) == "/tables/scratch"
    monkeypatch.setenv("GAUGELINE_SCRATCH", "/chosen")
    assert get_scratch_root(make_session("local[2]", {})) == "/chosen"
    assert (
        get_scratch_root(
            make_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_session("yarn", {}))


def test_appends_are_auto_compacted_and_view_stays_current(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "WRITES_PER_MERGE", 3)
    Table(spark, tmp_path, SCHEMA, ["day"]).show_as("followed")
    rows = [(key, key, MONDAY) for key in range(10)]
    for row in rows:
        table = Table(spark, tmp_path, SCHEMA, ["day"]).append(
            make_df(spark, [row], SCHEMA)
        )
        assert len(table.uris()) <= 4
    assert len(table.uris()) == 2
    assert_rows_equal(spark.table("followed"), rows)
    assert_rows_equal(table.read_last_written(), rows[-1:])
    assert len(table.retired_uris()) + 2 == len(list(tmp_path.glob("day=*/write=*")))

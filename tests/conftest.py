import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gaugeline.operators.ordered import BLOCK_ROWS_CONF
from gaugeline.session import build_session, session_settings
from gaugeline.storage.table import Table
from tests.samples import EdgeCaseRowGenerator, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with DST, to expose code that converts naive timestamps via the session zone."""
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("gaugeline tests", local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[tuple]]:
    return EdgeCaseRowGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def odd_data(odd_tables, tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture
def tiny_blocks(spark) -> Iterator[None]:
    """Lower the block size so that any group of more than a few dozen rows takes the hot-key code path."""
    with session_settings(spark, {BLOCK_ROWS_CONF: "32"}):
        yield


@pytest.fixture(params=["whole groups", "tiny blocks"])
def either_block_size(request) -> None:
    if request.param == "tiny blocks":
        request.getfixturevalue("tiny_blocks")


@pytest.fixture
def stop_before_commit(monkeypatch) -> Callable[[str], None]:
    """Return a function that takes a table's folder name and fails its next commit after the data files are written."""
    original_commit = Table._commit
    tables_to_fail = set()

    def failing_commit(table: Table, *args) -> None:
        name = table.folder.path.rpartition("/")[2]
        if name in tables_to_fail:
            tables_to_fail.remove(name)
            raise InterruptedError("simulated stop")
        original_commit(table, *args)

    monkeypatch.setattr(Table, "_commit", failing_commit)
    return tables_to_fail.add

"""Test that every query with reference SQL returns the same result as running that SQL in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from gaugeline.operators.ordered import BLOCK_ROWS_CONF
from gaugeline.plans import load_reference_sql, discover_queries
from tests.comparison import assert_matches_sql
from tests.samples import write_data_folder

QUERIES = discover_queries()
SQL = load_reference_sql()


def cross_check(spark: SparkSession, name: str, data_dir: str) -> None:
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], data_dir)


@pytest.fixture(scope="module")
def no_data(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def outcomes(
    request, spark, data_root, odd_data, no_data
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    hot_key_session = spark.newSession()
    hot_key_session.conf.set(BLOCK_ROWS_CONF, "32")
    sessions = {
        "sample tables": spark,
        "odd rows with hot keys": hot_key_session,
        "empty tables": spark,
    }
    data_dirs = {
        "sample tables": str(data_root / "sf0.001"),
        "odd rows with hot keys": odd_data,
        "empty tables": no_data,
    }
    selected_params = (
        test.callspec.params
        for test in request.session.items
        if "outcomes" in test.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(
            cross_check, sessions[tables], name, data_dirs[tables]
        )
        for name, tables in (
            (params["name"], params["tables"]) for params in selected_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "tables", ["sample tables", "odd rows with hot keys", "empty tables"]
)
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(outcomes, name, tables):
    outcomes[name, tables].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL.keys()))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, no_data, name
):
    assert QUERIES[name](spark, no_data).collect() == []

from hashlib import sha256

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from gaugeline.llm import exact_dedup, queries
from gaugeline.llm.fuse_filter import FuseFilter
from gaugeline.llm.segments import SegmentStore
from gaugeline.session import session_settings
from tests.comparison import assert_rows_equal
from tests.llm.corpora import ASCII_LOWER, documents, make_edge_case_rows


def reference_groups(rows: list[tuple]) -> list[tuple]:
    bodies = [(doc_id, (text or "").translate(ASCII_LOWER)) for doc_id, text in rows]
    result = []
    for doc_id, body in bodies:
        group_ids = [other_id for other_id, other_body in bodies if other_body == body]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        result.append(
            (
                doc_id,
                keep_id,
                len(group_ids),
                doc_id == keep_id,
                sha256(body.encode()).hexdigest(),
            )
        )
    return result


def collect_kept_ids(result_df) -> list[tuple[int, int]]:
    return sorted(map(tuple, result_df.select("keep_id", "copies").collect()))


def test_sample_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(str(sample_dir / "documents.parquet")).create_view(
        "documents"
    )
    expected = connection.sql(
        queries.load_cross_check_sql()["exact_duplicate_groups"]
    ).fetchall()
    assert_rows_equal(queries.exact_duplicate_groups(spark, str(sample_dir)), expected)


@pytest.mark.parametrize("batches", [1, 4])
def test_edge_cases_and_large_group_match_reference_for_any_batch_count(spark, batches):
    rows = make_edge_case_rows() + [
        (100 + i, ("Same É", "sAME É", "same é", f"own {i}")[i % 4]) for i in range(200)
    ]
    assert_rows_equal(
        exact_dedup.find_exact_duplicates(documents(spark, rows), batches),
        reference_groups(rows),
    )


def test_empty_input_returns_no_groups(spark):
    assert exact_dedup.find_exact_duplicates(documents(spark, [])).collect() == []


def test_ingest_ignores_uncommitted_batch_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    location = tmp_path / "it's a store"
    first_df = documents(spark, [(1, "a"), (2, "A")])
    second_df = documents(spark, [(3, "a"), (4, "b"), (5, "b")])
    assert collect_kept_ids(
        exact_dedup.SnapshotStore(spark, location, buckets=3).ingest(first_df, "monday")
    ) == [(2, 2)]
    with monkeypatch.context() as patch:
        patch.setattr(SegmentStore, "commit", lambda *_: None)
        exact_dedup.SnapshotStore(spark, location).ingest(
            documents(spark, [(9, "b")]), "stopped"
        )
    for _ in range(2):
        assert collect_kept_ids(
            exact_dedup.SnapshotStore(spark, location).ingest(second_df, "tuesday")
        ) == [(2, 1), (5, 2)]


def test_deduplicates_across_snapshots_of_very_different_sizes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "FILTER_KEYS", 10)
    store = exact_dedup.SnapshotStore(spark, tmp_path, buckets=1)
    batches = {0: range(3), 1000: range(200), 2000: [2, 199, 200]}
    actual = [
        collect_kept_ids(
            store.ingest(
                documents(spark, [(id_offset + i, str(i)) for i in numbers]),
                str(id_offset),
            )
        )
        for id_offset, numbers in batches.items()
    ]
    assert actual[1:] == [
        [(doc_id, 1) for doc_id in [0, 1, 2, *range(1003, 1200)]],
        [(2, 1), (1199, 1), (2200, 1)],
    ]


def test_digest_collisions_are_not_treated_as_duplicates(spark, tmp_path, monkeypatch):
    original_digested = exact_dedup._digested
    monkeypatch.setattr(
        exact_dedup,
        "_digested",
        lambda docs: original_digested(docs).withColumn("digest", lit(b"x" * 32)),
    )
    store = exact_dedup.SnapshotStore(spark, tmp_path)
    rows = [(1, "one"), (2, "other"), (3, "OTHER")]
    actual = [
        collect_kept_ids(store.ingest(documents(spark, [row]), row[1])) for row in rows
    ]
    assert actual == [[(1, 1)], [(2, 1)], [(2, 1)]]


def test_stored_texts_are_compared_without_a_shuffle(spark, tmp_path):
    store = exact_dedup.SnapshotStore(spark, tmp_path)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = [
            store.ingest(documents(spark, [(doc_id, "a")]), str(doc_id))
            for doc_id in range(2)
        ][-1]
        plan = spark._jvm.PythonSQLUtils.explainString(
            result_df._jdf.queryExecution(), "formatted"
        )
    exchanges = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert exchanges and not any("body" in node for node in exchanges)


@pytest.mark.parametrize("size", [0, 1, 2, 7, 300, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = (
        np.random.default_rng(size)
        .integers(2**63, size=size + 500_000)
        .astype(np.uint64)
    )
    serialized = FuseFilter.of(np.tile(keys[:size], 2)).to_bytes()
    matches = FuseFilter.from_bytes(serialized).may_hold(keys)
    assert matches[:size].all() and matches[size:].sum() < 30
    assert len(serialized) < 2.5 * size + 1000

import zlib

import pandas as pd
import pytest

from gaugeline.llm import queries, sharding
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    prose,
)


def run_sharding(
    spark, rows: list[tuple], num_shards: int, partitions: int = 3, **options
) -> pd.DataFrame:
    assigned_df = sharding.assign_shards(
        documents(spark, rows, partitions), num_shards, **options
    )
    return (
        assigned_df.select("record.doc_id", "record.text", "size", "shard", "slot")
        .orderBy("shard", "slot")
        .toPandas()
    )


def assert_balanced(assignments: pd.DataFrame, num_shards: int) -> None:
    by_shard = assignments.groupby("shard")
    assert list(by_shard.groups) == list(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for _, slots in by_shard["slot"]
    )
    target_size = assignments["size"].sum() / num_shards
    assert (by_shard["size"].sum() - target_size).abs().max() <= max(
        0.02 * target_size, assignments["size"].max()
    )


def test_sample_is_balanced_across_forty_shards(spark, sample_dir, sample_rows):
    actual = queries.shard_assignment(spark, str(sample_dir))
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in sample_rows
    ]
    assert_rows_equal(actual.drop("shard", "slot"), expected)
    assert_balanced(actual.toPandas(), 40)


def test_splits_skewed_group_and_colocates_small_groups(spark):
    rows = [(i, prose(0 if i % 3 == 0 else i // 3 + 1, 20)) for i in range(6000)]
    actual = run_sharding(spark, rows, 8)
    assert_balanced(actual, 8)
    shards_per_text = actual.groupby("text")["shard"].nunique()
    assert shards_per_text.pop(prose(0, 20)) >= 3 and (shards_per_text == 1).all()
    pd.testing.assert_frame_equal(
        actual, run_sharding(spark, rows[::-1], 8, partitions=5)
    )
    assert_balanced(run_sharding(spark, rows, 8, range_bytes=3000), 8)


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_edge_case_rows_get_unique_contiguous_slots(spark, shards):
    actual = sharding.assign_shards(
        documents(spark, make_edge_case_rows()), shards
    ).collect()
    assert_rows_equal([row["record"][:2] for row in actual], make_edge_case_rows())
    assert all(
        row["record"][name] == name for row in actual for name in COLLIDING_COLUMN_NAMES
    )
    positions = {(row["shard"], row["slot"]) for row in actual}
    assert len(positions) == len(actual) and all(
        slot == 0 or (shard, slot - 1) in positions for shard, slot in positions
    )
    assert {shard for shard, _ in positions} == set(
        range(min(shards, len(set(make_edge_case_rows()))))
    )


def test_empty_input_returns_no_shards(spark):
    assert run_sharding(spark, [], 4).empty


def test_written_shards_contain_every_record(spark, tmp_path):
    rows = [(i, prose(i)) for i in range(60)]
    sharding.write_shards(documents(spark, rows), tmp_path / "out", 3)
    assert sorted(path.name for path in (tmp_path / "out").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")).select(
            "record.doc_id", "record.text"
        ),
        rows,
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, None), *((i, prose(i)) for i in range(1, 60))]]
)
def test_sizes_and_checksums_match_written_shards(spark, tmp_path, monkeypatch, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(queries, "new_location", lambda *_: str(tmp_path / "out"))
    actual = queries.shard_assignment(spark, str(tmp_path))
    assert (tmp_path / "out").is_dir() and all(
        "/out/shard=" in path for path in actual.inputFiles()
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded]
    assert_rows_equal(actual.select("doc_id", "size", "text_crc32"), expected)

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gaugeline.storage.scratch import materialize
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, prose

ITEM, LONG = prose(5000, 30), prose(5001, 4000)
PIPELINE_INPUT_ROWS = [
    *((i, prose(i), "aa") for i in range(10)),
    (3, prose(3), "aa"),
    (10, prose(10), None),
    (None, prose(11), "aa"),
    (20, None, "aa"),
    (21, "1234 ?!", None),
    (30, prose(0).upper(), "aa"),
    (40, LONG, "aa"),
    (41, f"{LONG} more", "aa"),
    (42, LONG.replace(" ", "\n"), "aa"),
    (50, f"{prose(50)} {ITEM} {prose(51)}", "aa"),
]
DROPPED_BY_STAGE = [{20, 21}, {0}, {41, 42}, {50}]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), corpus_dir / "benchmark.parquet"
    )
    documents(spark, PIPELINE_INPUT_ROWS).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_rows(spark, data_dir):
    docs, expected_rows = documents(spark, PIPELINE_INPUT_ROWS), PIPELINE_INPUT_ROWS
    for stage_index, ((_, stage), dropped_ids) in enumerate(
        zip(corpus_pipeline.STAGES, DROPPED_BY_STAGE)
    ):
        expected_rows = [
            row
            for row in (dict.fromkeys(expected_rows) if stage_index else expected_rows)
            if row[0] not in dropped_ids
        ]
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == documents(spark, []).columns
        assert_rows_equal(docs, documents(spark, expected_rows))


def test_pipeline_encodes_documents_that_pass_all_filters(spark, data_dir):
    remaining_ids = {row[0] for row in PIPELINE_INPUT_ROWS}.difference(
        *DROPPED_BY_STAGE
    )
    assert_rows_equal(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "round_trip"),
        [(doc_id, True) for doc_id in remaining_ids],
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, stage):
    assert stage(spark, documents(spark, []), data_dir).collect() == []
    result_df = stage(
        spark,
        documents(spark, [(*row, "aa") for row in make_edge_case_rows()]),
        data_dir,
    )
    assert {10, 70, None} <= {row["doc_id"] for row in result_df.collect()}

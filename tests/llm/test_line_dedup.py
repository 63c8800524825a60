import random
from collections import defaultdict

import duckdb
import pytest

from gaugeline.llm import line_dedup, queries
from tests.comparison import assert_rows_equal
from tests.llm.corpora import ASCII_LOWER, documents, make_edge_case_rows

FOOTER = "All rights are reserved here"


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWER)

    doc_ids_by_line = defaultdict(set)
    split_docs = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    for doc_id, lines in split_docs:
        for line in lines:
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    result = []
    for doc_id, lines in split_docs:
        kept_lines = [
            line
            for line in lines
            if len(ids := doc_ids_by_line[normalize(line)]) < 3
            or doc_id in (None, max(ids))
        ]
        result.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return result


def test_sample_matches_reference_sql_without_python_udfs(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(str(sample_dir / "documents.parquet")).create_view(
        "documents"
    )
    actual = queries.common_line_removal(spark, str(sample_dir))
    assert_rows_equal(
        actual,
        connection.sql(
            queries.load_cross_check_sql()["common_line_removal"]
        ).fetchall(),
    )
    assert not any(
        keyword in actual._jdf.queryExecution().toString()
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_line_length_and_document_count_thresholds(spark):
    too_short = "😀" * 19
    at_limit = "😀" * 20
    in_two_docs = "only two documents have this"
    rows = [
        (1, f"{too_short}\n{at_limit}\n{in_two_docs}\n{in_two_docs}"),
        (2, f"\t{at_limit} \r\n{too_short}\n{in_two_docs}"),
        (3, f"{at_limit}\n{too_short}\n{at_limit}"),
        (0, at_limit),
    ]
    expected = [
        (1, 4, 1, f"{too_short}\n{in_two_docs}\n{in_two_docs}"),
        (2, 3, 1, f"{too_short}\n{in_two_docs}"),
    ]
    expected += [(3, 3, 0, rows[2][1]), (0, 1, 1, "")]
    assert_rows_equal(line_dedup.drop_common_lines(documents(spark, rows)), expected)


@pytest.mark.parametrize("batches", [1, 5])
def test_edge_cases_match_reference_for_any_batch_count(spark, batches):
    rng = random.Random(3)
    line_pool = (
        [f"Shared line É number {i}" for i in range(150)]
        + [FOOTER] * 60
        + ["", "short"] * 9
    )
    transforms = [str, str, str.upper, str.lower, " {}\r".format, "\xa0{}".format]
    texts = (
        "\n".join(rng.choice(transforms)(line) for line in rng.choices(line_pool, k=8))
        for _ in range(120)
    )
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts, 100),
        (None, FOOTER),
        *[(99, "a row that is there three times")] * 3,
    ]
    assert_rows_equal(
        line_dedup.drop_common_lines(documents(spark, rows), batches=batches),
        reference_line_dedup(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.drop_common_lines(documents(spark, [])).collect() == []


def test_line_index_compacts_by_level_and_filters_later_batches(spark, tmp_path):
    def make_batch(doc_id: int):
        return line_dedup.hash_lines(
            documents(spark, [(doc_id, f"{FOOTER}\nthe own line of document {doc_id}")])
        )

    levels = []
    for doc_id in (1, 2, 2, 3, 4):
        index = line_dedup.LineIndex(spark, tmp_path)
        index.add(make_batch(doc_id), str(doc_id))
        levels.append(index.levels())
    assert levels == [[0], [1], [1], [1, 0], [2]]
    assert [row["owner"] for row in index.common().collect()] == [1]
    remaining_df = index.unsettled(make_batch(5))
    assert len(remaining_df.collect()) == 1
    plan = remaining_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gaugeline.llm import quality, queries
from gaugeline.llm.line_crf import ChainBatch
from gaugeline.llm.line_features import FEATURES, extract_line_features
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, prose, read_sample_table

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed: int) -> str:
    """Return a synthetic, deliberately corrupted line."""
    words = prose(seed, 30).split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 30)][
        seed % 3
    ]


@pytest.fixture(scope="module")
def model(spark):
    def make_line(seed: int, is_good: int) -> str:
        return prose(seed, 5 + seed % 90) if is_good else junk(seed)

    rows = [
        (
            doc_id,
            "\n".join(
                make_line(doc_id * 10 + i, doc_id % 2) for i in range(doc_id % 7 + 1)
            ),
        )
        for doc_id in range(90)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in rows] + [
        (1, 1),
        (0, None),
        (None, 1),
        (500, 0),
        (90, 1),
    ]
    rows.append((90, "\n".join(prose(seed) for seed in range(200))))
    return quality.fit_quality_model(
        documents(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = dict(read_sample_table(sample_dir, "labels", "doc_id", "quality"))
    actual = queries.quality_scores(spark, str(sample_dir)).collect()
    assert all(
        is_held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, is_held_out, *_ in actual
    )
    held_out = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted in actual
        if is_held_out and doc_id in labels
    }
    assert (
        np.mean([predicted == labels[doc_id] for doc_id, predicted in held_out.items()])
        > 0.97
    )

    flipped_labels = [
        {"doc_id": doc_id, "quality": 1 - label if doc_id in held_out else label}
        for doc_id, label in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(sample_dir / "documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), actual)


def test_detects_low_quality_lines_and_weights_scores_by_length(spark, model):
    lines = [prose(1, 90), prose(2), junk(3), junk(4), junk(5), prose(6), prose(7, 20)]
    (row,) = quality.score_quality(
        documents(spark, [(1, "\n".join(lines))]), model
    ).collect()
    assert [score > 0.5 for score in row["line_scores"]] == [
        True,
        True,
        False,
        False,
        False,
        True,
        True,
    ]
    assert row["score"] == pytest.approx(
        np.average(row["line_scores"], weights=[len(line) + 1 for line in lines])
    )


def test_line_score_depends_on_adjacent_lines(model):
    marginals, _ = model.judge(
        extract_line_features(
            [
                f"{make_context(3)}\nSee | more\n{make_context(6)}"
                for make_context in (prose, junk)
            ]
        )
    )
    assert model.coupling > 0 and marginals[1] > marginals[4]


def test_edge_case_rows_are_scored_independently(spark, model):
    actual = quality.score_quality(
        documents(spark, make_edge_case_rows(), partitions=1), model
    ).select("doc_id", "score")
    expected = [
        (
            doc_id,
            (
                model.judge(extract_line_features([text]))[1].item()
                if (text or "").strip()
                else 0.0
            ),
        )
        for doc_id, text in make_edge_case_rows()
    ]
    assert all(0 <= score <= 1 for _, score in expected)
    assert_rows_equal(actual, expected)


def test_model_fitted_on_empty_input_returns_neutral_scores(spark):
    empty_model = quality.fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert quality.score_quality(documents(spark, []), empty_model).collect() == []
    assert_rows_equal(
        quality.score_quality(documents(spark, [(1, "a\nb")]), empty_model),
        [(1, 0.5, [0.5, 0.5])],
    )


def test_line_features_match_hand_computed_values():
    lines = extract_line_features(["", "Go go go go 1|.\n"])
    assert lines.bounds.tolist() == [0, 1, 3] and lines.lengths.tolist() == [1, 16, 1]
    expected = [
        5 / 16,
        7 / 16,
        1 / 16,
        1 / 16,
        1 / 16,
        0,
        1 / 16,
        np.log(16),
        np.log(1 + 11 / 5),
        1,
        3 / 5,
        1 / 5,
    ]
    assert dict(zip(FEATURES, lines.features[1])) == pytest.approx(
        dict(zip(FEATURES, expected))
    )


def test_marginals_match_brute_force_enumeration():
    unary_scores = np.random.default_rng(7).normal(size=11) * 2
    bounds = np.array([0, 6, 7, 11])
    expected = []
    for chain in np.split(unary_scores, bounds[1:-1]):
        labellings = np.array(list(product([0, 1], repeat=len(chain))))
        weights = np.exp(
            labellings @ chain + 1.3 * (np.diff(labellings) == 0).sum(axis=1)
        )
        expected.extend(weights @ labellings / weights.sum())
    assert ChainBatch(bounds).marginals(unary_scores, 1.3) == pytest.approx(expected)


def test_gradients_match_finite_differences():
    def loss(params: np.ndarray) -> float:
        return output_grads @ (
            params[:-1] + chains.messages(params[:-1], params[-1]).sum(axis=0)
        )

    chains, (unary_scores, output_grads) = ChainBatch(
        np.array([0, 5, 6, 9])
    ), np.random.default_rng(8).normal(size=(2, 9))
    actual = np.append(
        *chains.gradients(
            unary_scores, 0.7, chains.messages(unary_scores, 0.7), output_grads
        )
    )
    params = np.append(unary_scores, 0.7)
    assert actual == pytest.approx(
        [
            (loss(params + step) - loss(params - step)) / 2e-6
            for step in np.eye(10) * 1e-6
        ]
    )

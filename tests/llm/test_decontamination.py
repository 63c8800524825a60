"""Tests for benchmark decontamination. The benchmark items defined in this file are synthetic."""

import re

import pytest

from gaugeline.llm import decontamination, queries
from gaugeline.llm.characters import CharacterBuffer
from gaugeline.llm.templates import NAME, NUMBER, UNIT, WORDING, tokenise
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, prose, read_sample_table

QUESTION_TEMPLATE = (
    "{0} picks {3} of apples in the orchard and gives {4} to {1}. "
    "How much does {2} still have in the basket, out of the {5} that were picked?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "Alice", "12 kg", "5", "12"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "which river runs through the capital"),
]
BENCHMARK_ITEMS += [(3, "two words"), (4, None), (5, "")]
CASES = {
    "as written": (ORIGINAL_QUESTION, True),
    "in capitals, spaced out": (ORIGINAL_QUESTION.upper().replace(" ", " |\n"), True),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Mary Ann", "Tom", "Mary Ann", "2,500.5 pounds", "twenty-one", "2,500.5"
        ),
        True,
    ),
    "a word put in": (ORIGINAL_QUESTION.replace("the basket", "the old basket"), True),
    "thirteen tokens": (" ".join(ORIGINAL_QUESTION.split()[3:16]), True),
    "twelve tokens": (" ".join(ORIGINAL_QUESTION.split()[3:15]), False),
    "another person is asked about": (
        QUESTION_TEMPLATE.format("Mary", "Tom", "Tom", "9 tons", "4", "9"),
        False,
    ),
    "two people become one": (
        QUESTION_TEMPLATE.format("Tom", "Tom", "Tom", "9 tons", "4", "9"),
        False,
    ),
    "a number does not return": (
        QUESTION_TEMPLATE.format("Mary", "Tom", "Mary", "9 tons", "4", "7"),
        False,
    ),
    "a short item, whole": ("Which river runs through the capital?", True),
    "most of a short item": ("which river runs through the", False),
    "the same topic": (
        "Alice picks 12 kg of pears and sells them to Bob in the orchard.",
        False,
    ),
}


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def make_case_rows() -> list[tuple[int, str]]:
    return [
        (doc_id, f"😀 {prose(doc_id)} so {text} so {prose(doc_id + 50)}")
        for doc_id, (text, _) in enumerate(CASES.values(), 100)
    ]


@pytest.fixture(scope="module")
def verdicts(spark):
    result_df = decontamination.find_contamination(
        documents(spark, make_case_rows()), benchmark(spark)
    )
    return dict(zip(CASES, result_df.orderBy("doc_id").collect()))


@pytest.mark.parametrize("case", CASES)
def test_contaminated_flag_matches_expected(verdicts, case):
    assert verdicts[case]["contaminated"] == CASES[case][1]


@pytest.mark.parametrize(
    ("case", "as_written"), [("as written", True), ("other values", False)]
)
def test_reports_passage_offsets_and_match_details(verdicts, case, as_written):
    ((start, end, *details),) = verdicts[case]["passages"]
    assert dict(make_case_rows())[verdicts[case]["doc_id"]][start:end] == CASES[case][
        0
    ].removesuffix("?")
    assert details == [1, 1, 1.0, as_written]


def test_sample_data_matches_naive_substring_search(spark, sample_dir, sample_rows):
    def normalize(text: str) -> str:
        return " ".join(["", *re.findall(r"\w+", text.lower()), ""])

    items = [
        normalize(text).split()
        for (text,) in read_sample_table(sample_dir, "benchmark", "text")
    ]
    ngrams = [f" {' '.join(words[:13])} " for words in items] + [
        f" {' '.join(words[-13:])} " for words in items
    ]
    expected = [
        (doc_id, any(ngram in text for ngram in ngrams))
        for doc_id, text in ((i, normalize(t)) for i, t in sample_rows)
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(
        queries.benchmark_contamination(spark, str(sample_dir)).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 1)
    result_df = decontamination.find_contamination(
        documents(spark, make_case_rows()), benchmark(spark)
    ).orderBy("doc_id")
    assert [row["contaminated"] for row in result_df.collect()] == [
        is_contaminated for _, is_contaminated in CASES.values()
    ]


def test_drops_all_contaminated_rows_and_keeps_edge_cases(spark):
    split_item_rows = [(80, "which river runs"), (81, "through the capital")]
    contaminated_rows = [
        (doc_id, f"{prose(doc_id, 5)} {ORIGINAL_QUESTION}")
        for doc_id in range(100, 400)
    ] + [(99, f"{prose(1, 150_000)} {ORIGINAL_QUESTION}")]
    clean_df = decontamination.drop_contaminated(
        documents(
            spark, make_edge_case_rows() + split_item_rows + contaminated_rows, 1
        ),
        benchmark(spark),
    )
    assert_rows_equal(
        clean_df, documents(spark, make_edge_case_rows() + split_item_rows)
    )


def test_shared_item_prefix_causes_no_false_positives_or_negatives(spark):
    prefix = "which of the following is the best answer to this"
    items = [
        (item_id, f"{prefix} item{prose(item_id, 30).lower()}")
        for item_id in range(2000)
    ]
    rows = [(1, f"{prose(5000)} {prefix} riddle"), (2, f"so {items[1234][1]} so")]
    result_df = decontamination.find_contamination(
        documents(spark, rows), benchmark(spark, items)
    )
    assert_rows_equal(
        result_df.select("doc_id", "passages.item_id", "passages.items"),
        [(1, [], []), (2, [1234], [1])],
    )


def test_matches_slot_heavy_questions_but_not_plain_value_lists(spark):
    race_template = (
        "{} runs {} km in {} minutes and {} runs {} km in {} minutes. Who is faster?"
    )
    numbers, other_numbers = (
        ", ".join(map(str, range(start, start + 30))) for start in (1, 101)
    )
    items = [
        (1, race_template.format("Tom", 5, 30, "Mary", 8, 40)),
        (2, f"What is the median of {numbers}, 30?"),
        (3, "Add 5 kg, 3 kg, 8 kg, 4 kg, 6 kg, 9 kg and 2 kg."),
    ]
    cases = [
        (race_template.format("Ann", 7, 25, "Joe", 9, 50), [1]),
        (race_template.format("Ann", 7, 25, "then Joe", 9, 50), [1]),
        (race_template.format("Ann", 7, 25, "Ann", 9, 50), []),
        (f"What is the median of {other_numbers}, 130?", [2]),
        (f"What is the median of {other_numbers}, 131?", []),
        ("Add 15 g, 13 g, 18 g, 14 g, 16 g, 19 g and 12 g.", [3]),
        ("bags of 15 g, 13 g, 18 g, 14 g, 16 g, 19 g and 12 g", []),
        (f"pages {other_numbers}", []),
    ]
    rows = [
        (doc_id, f"{prose(doc_id)} so {text} so {prose(doc_id + 50)}")
        for doc_id, (text, _) in enumerate(cases)
    ]
    result_df = decontamination.find_contamination(
        documents(spark, rows), benchmark(spark, items)
    )
    expected = [
        (doc_id, item_ids, [1.0] * len(item_ids))
        for doc_id, (_, item_ids) in enumerate(cases)
    ]
    assert_rows_equal(
        result_df.select("doc_id", "passages.item_id", "passages.coverage"), expected
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        decontamination.find_contamination(
            documents(spark, []), benchmark(spark)
        ).collect()
        == []
    )
    result_df = decontamination.find_contamination(
        documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark, [])
    )
    assert_rows_equal(result_df, [(1, False, [])])


def test_tokenise_assigns_slot_types_and_merges_adjacent_slots():
    characters = CharacterBuffer(
        ["The Mary Ann paid $3.50 for 5km, twenty-one NASA 漢字"]
    )
    _, tokens = tokenise(characters)
    token_texts = [
        characters.joined[start:end] for start, end in zip(tokens.starts, tokens.ends)
    ]
    assert token_texts == [
        "The",
        "Mary Ann",
        "paid",
        "$",
        "3.50",
        "for",
        "5",
        "km",
        "twenty-one",
        "NASA",
        "漢",
        "字",
    ]
    assert list(tokens.types) == [
        WORDING,
        NAME,
        WORDING,
        UNIT,
        NUMBER,
        WORDING,
        NUMBER,
        UNIT,
        NUMBER,
        *[WORDING] * 3,
    ]

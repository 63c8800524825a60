import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from gaugeline.llm import language, queries
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, prose, read_sample_table
from tests.shuffles import count_shuffled_records

SYLLABLES = {
    "aa": "ta re mi so lu ka",
    "bb": "sch ung ei ta ö ber",
    "cc": "да но ми ру ше ло",
}
TRAINING_ROWS = [
    (i, prose(i, 80, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for i in range(12)
]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(
        documents(
            spark, [*TRAINING_ROWS, (90, "zzz unlabelled", None), (91, None, "aa")]
        )
    )


def reference_predictions(texts: list[str]) -> list[tuple[str, float]]:
    def extract_ngrams(word: str, length: int) -> list[str]:
        padded = f" {word} " if length > 1 else word
        return (
            [padded[i : i + length] for i in range(len(padded) - length + 1)]
            if length
            else [word]
        )

    def split_words(text: str) -> list[str]:
        return re.findall(r"[^\W\d_]+", text.lower())

    counts = defaultdict(Counter)
    for _, text, lang in TRAINING_ROWS:
        for length in language.BACKOFF_ORDER:
            counts[length, lang].update(
                ngram
                for word in split_words(text)
                for ngram in extract_ngrams(word, length)
            )
    log_probs = {
        key: {ngram: math.log(n / counter.total()) for ngram, n in counter.items()}
        for key, counter in counts.items()
    }
    floors = {
        length: min(min(log_probs[length, lang].values()) for lang in SYLLABLES) - 2
        for length in language.BACKOFF_ORDER
    }
    result = []
    for text in texts:
        totals, matched_words, word_count = (
            dict.fromkeys(SYLLABLES, 0.0),
            0,
            len(split_words(text)),
        )
        for word in split_words(text):
            for length in language.BACKOFF_ORDER:
                if known := [
                    ngram
                    for ngram in extract_ngrams(word, length)
                    if any(ngram in log_probs[length, code] for code in totals)
                ]:
                    for lang in totals:
                        totals[lang] += sum(
                            log_probs[length, lang].get(ngram, floors[length])
                            for ngram in known
                        ) / len(known)
                    matched_words += 1
                    break
        best_lang = max(totals, key=totals.get)
        normalizer = sum(
            math.exp((total - totals[best_lang]) / math.sqrt(word_count))
            for total in totals.values()
        )
        result.append((best_lang, matched_words / word_count / normalizer))
    return result


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    labels = dict(read_sample_table(sample_dir, "documents", "doc_id", "lang"))
    actual = queries.document_languages(spark, str(sample_dir)).collect()
    assert_rows_equal(
        [row[:2] for row in actual],
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in labels],
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in actual if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) > 0.98 and all(
        0 <= row["score"] <= 1 for row in actual
    )


def test_scores_match_reference_backoff_model(spark, model):
    texts = [
        "TA",
        "ta re",
        "Taremisoluka",
        "ungberö ta",
        "tq",
        "qöq",
        "рушелода ta!",
        "schre zzz",
        "ta 漢 ми",
    ]
    actual = language.identify_languages(documents(spark, enumerate(texts)), model)
    assert_rows_equal(
        actual,
        [
            (doc_id, *prediction)
            for doc_id, prediction in enumerate(reference_predictions(texts))
        ],
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (80, "\u0301"), (81, "漢字")]
    actual = language.identify_languages(documents(spark, rows), model).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert_rows_equal([(doc_id, lang == "und") for doc_id, lang, _ in actual], expected)
    assert all(
        score == 0 for doc_id, lang, score in actual if lang == "und" or doc_id == 81
    )


def test_drop_unidentified_keeps_every_known_language(spark, model):
    rows = [
        (doc_id, prose(99, 12, syllables))
        for doc_id, syllables in enumerate(SYLLABLES.values())
    ]
    rows += [(7, "漢字"), (8, "1"), (9, None)]
    docs = documents(spark, rows)
    assert_rows_equal(
        language.drop_unidentified(docs, model), docs.filter("doc_id < 3")
    )


def test_small_model_respects_max_entries_and_predicts_correctly(spark):
    small_model = language.fit_language_model(
        documents(spark, TRAINING_ROWS), max_entries=150
    )
    assert len(small_model.gains) <= 150
    assert list(
        small_model.predict(
            [prose(77, 30, syllables) for syllables in SYLLABLES.values()]
        )[0]
    ) == list(SYLLABLES)


@pytest.mark.parametrize("max_entries", [0, 150])
def test_results_are_independent_of_max_entries(spark, model, max_entries):
    small_model = language.fit_language_model(
        documents(spark, TRAINING_ROWS), max_entries
    )
    texts = [text for _, text, _ in TRAINING_ROWS[::5]] + [
        prose(77, 30, syllables) for syllables in SYLLABLES.values()
    ]
    texts += [
        "Taremisoluka taremisoluka",
        "ungberö ta",
        "tq",
        "qöq",
        "рушелода ta!",
        "schre zzz",
        "ta 漢 ми",
    ]
    expected = [
        (doc_id, *prediction)
        for doc_id, prediction in enumerate(reference_predictions(texts), 1000)
    ]
    edge_rows = [*make_edge_case_rows(), (70, prose(3, 150_000))]
    expected += map(
        tuple, language.identify_languages(documents(spark, edge_rows), model).collect()
    )
    assert_rows_equal(
        language.identify_languages(
            documents(spark, [*enumerate(texts, 1000), *edge_rows]), small_model
        ),
        expected,
    )


def test_rare_word_lookups_are_shared_across_documents(spark):
    join_only_model = language.fit_language_model(
        documents(spark, TRAINING_ROWS), max_entries=0
    )
    text = f"{TRAINING_ROWS[0][1]} {prose(77, 80, SYLLABLES['bb'])}"
    copies = 1000
    actual = []
    docs = documents(spark, [(doc_id, text) for doc_id in range(copies)]).coalesce(1)
    shuffled_records = count_shuffled_records(
        spark,
        lambda: actual.extend(
            language.identify_languages(docs, join_only_model).collect()
        ),
    )
    (expected,) = reference_predictions([text])
    assert_rows_equal(actual, [(doc_id, *expected) for doc_id in range(copies)])
    assert copies <= shuffled_records - join_only_model.rest.count() < 10 * copies


def test_model_fitted_on_empty_input_identifies_no_language(spark):
    empty_model = language.fit_language_model(documents(spark, []))
    assert (
        language.identify_languages(documents(spark, []), empty_model).collect() == []
    )
    assert_rows_equal(
        language.identify_languages(documents(spark, [(1, "word")]), empty_model),
        [(1, "und", 0.0)],
    )
    filtered_df = language.drop_unidentified(
        documents(spark, [(1, "word"), (2, "12"), (3, None)]), empty_model
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(1,)])

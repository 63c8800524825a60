import random
import struct
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gaugeline.llm import queries, token_files
from gaugeline.llm.word_cache import WordCache, get_tokenizer_file
from gaugeline.session import session_settings
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, prose


def reference_tokens(
    rows: list[tuple], tokenizer_name: str = queries.BYTE_TOKENIZER
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_file(tokenizer_name)))
    result = []
    offset = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        result.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    return result


def round_trip_token_files(
    spark,
    rows: list[tuple],
    output_dir,
    tokenizer_name: str = queries.BYTE_TOKENIZER,
    **options,
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        token_files.write_token_files(
            documents(spark, rows),
            str(output_dir),
            get_tokenizer_file(tokenizer_name),
            2,
            **options,
        )
    return token_files.read_token_files(spark, str(output_dir))


def test_sample_matches_reference_tokenizer(spark, sample_dir, sample_rows):
    expected = [
        (*row[:3], zlib.crc32(struct.pack(f"<{row[2]}I", *row[3])))
        for row in reference_tokens(sample_rows)
    ]
    assert_rows_equal(queries.token_file_index(spark, str(sample_dir)), expected)


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_edge_cases_and_unusual_whitespace_round_trip(spark, tmp_path, name):
    rng = random.Random(5)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        "\u2009",
        "\u3000",
        "\x1c",
        "\x85",
        "é",
        "a",
        "'s",
        "7",
    ]
    fragments += ["<|endoftext|>", ".", ",", "'", "ß"]
    rows = make_edge_case_rows() + [
        (100 + i, "".join(rng.choices(fragments, k=80))) for i in range(200)
    ]
    assert_rows_equal(
        round_trip_token_files(spark, rows, tmp_path, name),
        reference_tokens(rows, name),
    )


def test_empty_input_round_trips(spark, tmp_path):
    assert (
        token_files.compute_checksums(
            round_trip_token_files(spark, [], tmp_path)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tmp_path, encoding, stored_as
):
    rows = [(i, prose(i, 200)) for i in range(1200)]
    tokens_df = round_trip_token_files(
        spark, rows, tmp_path, encoding=encoding, row_group_bytes=40_000, page_rows=8
    )
    for path in tmp_path.glob("tokens/*.parquet"):
        metadata = pq.ParquetFile(path).metadata
        doc_id_column = metadata.row_group(0).column(0)
        ids_column = metadata.row_group(0).column(4)
        assert metadata.num_row_groups > 1 and stored_as in " ".join(
            ids_column.encodings
        )
        assert doc_id_column.has_column_index and ids_column.has_offset_index
    filtered_df = tokens_df.filter("doc_id = 700")
    assert_rows_equal(filtered_df, [reference_tokens(rows)[700]])
    assert (
        "EqualTo(doc_id,700)"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        "ids"
        not in tokens_df.select("start", "n_tokens")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_cache_eviction_does_not_change_token_ids():
    cache = WordCache(
        lambda words: [list(word.encode()) for word in words], by_word=True, capacity=20
    )
    for seed in range(20):
        assert cache.encode(pa.array([prose(seed), ""])).to_pylist() == [
            list(prose(seed).encode()),
            [],
        ]
    assert 0 < len(cache) <= 20

"""Small test corpora. All texts in this module are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """digest body fingerprint node component_id keep_id kept key size shard slot range record score
    lang_pred line_hash owner dropped blob rules spans path passage window part ids count good _salt _rows""".split()

Row = tuple[int | None, str | None] | tuple[int | None, str | None, str | None]


def prose(
    seed: int, words: int = 60, syllables: str = "ta re mi so lu ka ne po di va"
) -> str:
    """Generate sentences of random pseudo-words. Each set of `syllables` simulates a language."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    tokens = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "Two words",
    "TWO  WORDS",
    "two words",
    "12345 !!! 67",
    "Ünïcode İ ß ﬁ 漢字かな 😀\xa0no\u2003break \u0301\x00 end",
    "üNïCODE İ ß ﬁ 漢字かな 😀\xa0NO\u2003break \u0301\x00 end",
    "  it's we'll\r\n  indented \n\n <|endoftext|> <s>  </s>   ",
    "x" * 3000,
    "\n".join(prose(seed, 40) for seed in range(2200)),
]


def make_edge_case_rows() -> list[Row]:
    """Return rows with edge-case texts and ids, including a duplicate row and a row with a null id."""
    ids = [-(2**63), -5, 0, 2**63 - 1, *range(1, len(EDGE_CASE_TEXTS) - 3)]
    return [
        *zip(ids, EDGE_CASE_TEXTS),
        (70, prose(70)),
        (70, prose(70)),
        (71, None),
        (None, prose(72)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from `rows`, adding extra columns that must not affect results."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in (*COLLIDING_COLUMN_NAMES, "a.b"):
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def read_sample_table(data_dir: Path, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(data_dir / f"{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )

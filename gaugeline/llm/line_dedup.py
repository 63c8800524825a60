"""Cross-document line deduplication, backed by an LSM-style index of sorted runs of line hashes.

Texts are split on line feeds; a null or empty text counts as one empty line. A line's deduplication key is the line
with ASCII whitespace trimmed and ASCII letters lowercased. For each 128-bit key hash, a run stores the number of
documents containing the line and the `owner`, the document that keeps it. Only built-in Spark functions are used.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
)

from gaugeline.llm.corpus import (
    ascii_lower,
    split_by_id_descending,
    evaluate_once,
    select_texts_with_id,
    select_texts,
    join_with_salting,
)
from gaugeline.llm.segments import Segment, SegmentStore
from gaugeline.storage.scratch import materialize, new_location

RUN_SCHEMA = "line_hash binary, owner long, documents long"
WHITE_SPACE = " \t\n\v\f\r"
HASH_BYTES = 16


class LineIndex:
    """An incremental index of line hashes stored at `location`. A line is common once `min_documents` contain it.

    Each batch adds a run at level 0. When a level reaches `fan_in` runs, they are compacted into one run at the next
    level, so the number of runs a batch is joined against grows logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        min_documents: int = 3,
        fan_in: int = 2,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("A merge needs at least two runs")
        self._store = SegmentStore(spark, location, RUN_SCHEMA, buckets)
        self._is_common = col("documents") >= min_documents
        self._fan_in = fan_in

    def add(self, lines: DataFrame, batch_id: str) -> None:
        """Index the `hash_lines` output for a batch of new documents. Idempotent for a given `batch_id`."""
        if not self._store.of_batch(batch_id):
            self._store.commit(self._store.write(self.unsettled(lines), batch_id))
        self._compact()

    def unsettled(self, lines: DataFrame) -> DataFrame:
        """Build the run for a batch: aggregate its lines by hash, excluding those already common in an existing run."""
        aggregates = F.max("doc_id").alias("owner"), count_distinct("doc_id").alias(
            "documents"
        )
        line_stats = lines.groupBy("line_hash").agg(*aggregates)
        known_common = (
            self._store.read(run).filter(self._is_common).hint("merge")
            for run in self._store.live()
        )
        return reduce(
            lambda acc, run: acc.join(run, "line_hash", "left_anti"),
            known_common,
            line_stats,
        )

    def common(self) -> DataFrame:
        """Return each common `line_hash` and its `owner`, the largest `doc_id` containing it in its earliest batch."""
        runs = self._store.live()
        merged = self._merged(runs) if runs else self._store.read_all()
        return merged.filter(self._is_common).select("line_hash", "owner")

    def levels(self) -> list[int]:
        """Return the level of each run, oldest first."""
        return [run.level for run in self._store.live()]

    def _compact(self) -> None:
        while len(latest_runs := self._store.live()[-self._fan_in :]) == self._fan_in:
            if latest_runs[0].level != latest_runs[-1].level:
                return
            self._store.commit(
                self._store.write(self._merged(latest_runs), merging=latest_runs)
            )

    def _merged(self, runs: list[Segment]) -> DataFrame:
        """Merge runs starting with the newest (smallest), so the largest is read once and never shuffled."""
        return reduce(_merge_runs, map(self._store.read, reversed(runs)))


def hash_lines(docs: DataFrame, min_length: int = 20) -> DataFrame:
    """Return `doc_id`, 0-based `line_number` and `line_hash` for lines whose key has >= `min_length` code points."""
    lines = select_texts_with_id(docs).select(
        "doc_id", posexplode(split("text", "\n")).alias("line_number", "line")
    )
    keys = lines.withColumn("key", btrim("line", lit(WHITE_SPACE))).filter(
        length("key") >= min_length
    )
    line_hash = unhex(substring(sha2(ascii_lower(col("key")), 256), 1, 2 * HASH_BYTES))
    return keys.select("doc_id", "line_number", line_hash.alias("line_hash"))


def strip_common_lines(
    docs: DataFrame, lines: DataFrame, common_lines: DataFrame
) -> DataFrame:
    """Remove common lines owned by other documents. Return `doc_id`, `n_lines`, `n_dropped` and `text` per row."""
    duplicates = join_with_salting(lines, common_lines, "line_hash").filter(
        col("doc_id") != col("owner")
    )
    lines_to_drop = duplicates.groupBy("doc_id").agg(
        collect_set("line_number").alias("dropped")
    )
    joined = select_texts(docs).join(
        lines_to_drop.hint("shuffle_hash"), "doc_id", "left"
    )
    stripped_text = evaluate_once(split("text", "\n"), _join_remaining_lines)
    return joined.select(
        "doc_id",
        size(split("text", "\n")).cast("long").alias("n_lines"),
        zeroifnull(array_size("dropped")).cast("long").alias("n_dropped"),
        when(col("dropped").isNull(), col("text"))
        .otherwise(stripped_text)
        .alias("text"),
    )


def drop_common_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3, batches: int = 3
) -> DataFrame:
    """Apply `strip_common_lines` to a whole table, keeping each common line only in the largest `doc_id` containing it.

    That document keeps every occurrence of the line. The table is indexed in `batches` descending id ranges; batching
    does not affect the result. Duplicate rows count as one document but are all returned. Rows with a null id are not
    counted and keep their text. A document that loses all its lines gets an empty text, and empty input yields no rows.
    """
    index = LineIndex(
        docs.sparkSession, new_location(docs.sparkSession, "line-runs"), min_documents
    )
    lines = materialize(hash_lines(docs, min_length))
    for batch_id, batch in enumerate(split_by_id_descending(lines, batches)):
        index.add(batch, str(batch_id))
    return strip_common_lines(docs, lines, index.common())


def _merge_runs(newer: DataFrame, older: DataFrame) -> DataFrame:
    joined = newer.alias("newer").join(
        older.alias("older").hint("merge"), "line_hash", "full"
    )
    doc_count = (zeroifnull("older.documents") + zeroifnull("newer.documents")).alias(
        "documents"
    )
    return joined.select(
        "line_hash", coalesce("older.owner", "newer.owner").alias("owner"), doc_count
    )


def _join_remaining_lines(lines: Column) -> Column:
    line_numbers = array_except(sequence(lit(0), size(lines) - 1), col("dropped"))
    return array_join(
        transform(line_numbers, lambda line_number: lines[line_number]), "\n"
    )

"""Read CSV files and validate every line against a declared schema.

Spark's CSV reader tolerates malformed quoting, skips blank-looking lines and does not report line numbers, and its text
reader needs all paths up front. Neither suits a load that must reject and report invalid lines. Instead, executors read
the listed files as lines, large files in multiple splits, and column expressions parse them. Valid lines are never shuffled.
"""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    substring,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gaugeline.functions.parsing import decimal_sql, time_sql
from gaugeline.schemas import COUNT, NUMBER, TEXT, TIME, build_schema
from gaugeline.storage.folders import FileEntry, Folder, decode_name, spread
from gaugeline.storage.scratch import cached

SPLIT_BYTES = 16 << 20
LINES_PER_BATCH = 10_000
LINE_SCHEMA = build_schema(
    file_name=TEXT, split_start=COUNT, line_in_split=COUNT, line_text=TEXT
)
# Matches one field: either quoted, with embedded quotes doubled, or unquoted, with no quotes or commas.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
BAD_LINE_SCHEMA = build_schema(
    file_name=TEXT, line_number=COUNT, reason=TEXT, line_text=TEXT
)
SPLIT_KEYS = ("file_name", "split_start")
# Maps each data type to its parser and the rejection reason used when parsing fails. Strings need no parsing.
PARSERS = {NUMBER: (decimal_sql, "bad_value"), TIME: (time_sql, "bad_time")}


class ParsedCsvLines(NamedTuple):
    """Valid and invalid CSV lines, excluding headers and empty lines.

    `good` has the file name and the declared columns. `bad` has the columns of `BAD_LINE_SCHEMA`, with line
    numbers that count the header and empty lines.
    """

    good: DataFrame
    bad: DataFrame


def read_lines(folder: Folder, files: DataFrame) -> DataFrame:
    """Read the listed files as lines, without LF or CRLF, each numbered from 1 within the split where it starts.

    A file that was deleted or replaced after it was listed yields a line with null text.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_batches, buffered_count = [], 0
        for split in (row for batch in batches for row in batch.to_pylist()):
            start = split.pop("split_start")
            lines = _read_split_lines(folder, FileEntry(**split), start)
            split_key_columns = pa.repeat(
                decode_name(split["stored_name"]), len(lines)
            ), pa.repeat(start, len(lines))
            columns = [
                *split_key_columns,
                np.arange(1, len(lines) + 1),
                pa.array(lines, pa.string()),
            ]
            buffered_batches.append(pa.record_batch(columns, LINE_SCHEMA.names))
            if (buffered_count := buffered_count + len(lines) + 1) >= LINES_PER_BATCH:
                yield pa.concat_batches(buffered_batches)
                buffered_batches, buffered_count = [], 0
        if buffered_batches:
            yield pa.concat_batches(buffered_batches)

    split_starts = explode(
        sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(SPLIT_BYTES))
    )
    return spread(
        files.select(*FileEntry._fields, split_starts.alias("split_start"))
    ).mapInArrow(read_splits, LINE_SCHEMA)


@contextmanager
def read_csv(
    folder: Folder, files: DataFrame, schema: StructType
) -> Iterator[ParsedCsvLines]:
    """Parse the listed files, mapping fields to `schema` by position. Use the result within the `with` block."""
    is_header = (
        (col("split_start") == 0)
        & (col("line_in_split") == 1)
        & ~col("reason").eqNullSafe("replaced")
    )
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with cached(_parse_and_validate(read_lines(folder, files), schema)) as lines_df:
        line_counts_df = lines_df.groupBy(*SPLIT_KEYS).agg(count("*").alias("lines"))
        line_offsets_df = line_counts_df.withColumn(
            "lines_before", F.sum("lines").over(preceding_window)
        ).filter(col("split_start") > 0)
        invalid_df = lines_df.filter(col("reason").isNotNull() & ~is_header).join(
            line_offsets_df, list(SPLIT_KEYS), "left"
        )
        numbered_invalid_df = invalid_df.withColumn(
            "line_number", zeroifnull("lines_before") + col("line_in_split")
        )
        valid_df = lines_df.filter(col("is_good") & ~is_header)
        yield ParsedCsvLines(
            valid_df.select("file_name", *schema.names),
            numbered_invalid_df.select(*BAD_LINE_SCHEMA.names),
        )


def _read_split_lines(folder: Folder, entry: FileEntry, start: int) -> list[str | None]:
    """Read the lines that start within the split, continuing past the split boundary to finish the last one."""
    try:
        with io.BufferedReader(folder.open(entry.stored_name)) as file:
            if start:
                file.seek(start - 1)
                file.readline()
            content = file.read(max(start + SPLIT_BYTES - file.tell(), 0))
            if content and not content.endswith(b"\n"):
                content += file.readline()
    except FileNotFoundError:
        return [None]
    if not folder.holds(entry):
        return [None]
    *terminated_lines, remainder = (
        content.decode(errors="replace").replace("\r\n", "\n").split("\n")
    )
    return [*terminated_lines, remainder] if remainder else terminated_lines


def _parse_and_validate(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add the schema's columns, `is_good` and a rejection `reason`. Only invalid lines keep their `line_text`."""
    parsers = {
        column.name: PARSERS[column.dataType]
        for column in schema
        if column.dataType in PARSERS
    }
    raw_fields_df = lines_df.withColumn(
        "fields", _fields(col("line_text"))
    ).withColumns(
        {
            f"{name}_text": _unquote_field(get("fields", index))
            for index, name in enumerate(schema.names)
        }
    )
    typed_df = raw_fields_df.withColumns(
        {name: col(f"{name}_text") for name in schema.names}
        | {name: expr(parse(f"{name}_text")) for name, (parse, _) in parsers.items()}
    )
    reason = when(~array_size("fields").eqNullSafe(len(schema)), "bad_shape")
    for name, (_, error_code) in parsers.items():
        reason = reason.when(
            col(f"{name}_text").isNotNull() & col(name).isNull(), error_code
        )
    has_text = col("line_text") != ""
    return typed_df.withColumn(
        "reason", when(isnull("line_text"), "replaced").when(has_text, reason)
    ).select(
        *SPLIT_KEYS,
        "line_in_split",
        "reason",
        (has_text & col("reason").isNull()).alias("is_good"),
        when(col("reason").isNotNull(), col("line_text")).alias("line_text"),
        *schema.names,
    )


def _fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    comma_terminated = concat(line, lit(","))
    return when(~line.contains('"'), F.split(line, ",")).when(
        comma_terminated.rlike(rf"\A(?:{FIELD_PATTERN},)++\z"),
        regexp_extract_all(comma_terminated, lit(f"({FIELD_PATTERN}),")),
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unquoted).otherwise(field)
    )

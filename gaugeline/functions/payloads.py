"""Decode JSON message payloads into typed columns.

Decoding is a chain of projections, each a SQL select list over the previous one, so DataFrames and catalog views
share one definition. The landing job persists the result, so batch and streaming jobs see the same decoded values.
"""

from gaugeline.functions.parsing import (
    decimal_sql,
    pushdown_barrier_sql,
    parse_json_items_sql,
    extract_single_item_sql,
    time_sql,
)
from gaugeline.schemas import NUMBER, TEXT, TIME, build_schema

SelectList = tuple[str, ...]

# The payload fields, plus `fault`, which holds the error code if decoding fails.
DECODED_SCHEMA = build_schema(
    sensor_id=TEXT,
    metric_name=TEXT,
    metric_value=NUMBER,
    status=TEXT,
    ingestion_timestamp=TIME,
    fault=TEXT,
)
# Session config that allows duplicate keys in JSON objects. The last value for a key is used.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def build_decoding_steps(columns: list[str]) -> list[SelectList]:
    """Return projections that decode `payload` into the `DECODED_SCHEMA` columns. Landed messages need none."""
    if set(DECODED_SCHEMA.names) <= set(columns):
        return []
    string_schema = f"struct<{', '.join(f'{name}: string' for name in (*DECODED_SCHEMA.names[:-1], 'seal'))}>"
    value_expr = decimal_sql("parsed.metric_value")
    time_expr = time_sql("parsed.ingestion_timestamp")
    decoded_expr = pushdown_barrier_sql(
        sensor_id="parsed.sensor_id",
        metric_name="parsed.metric_name",
        metric_value="typed_value",
        status="parsed.status",
        ingestion_timestamp="typed_time",
        fault="""CASE WHEN parsed IS NULL THEN 'not_object'
                      WHEN parsed.metric_value IS NOT NULL AND typed_value IS NULL THEN 'bad_value'
                      WHEN parsed.ingestion_timestamp IS NOT NULL AND typed_time IS NULL THEN 'bad_time' END""",
    )
    return [
        *(
            _build_variant_parsing_steps
            if "record_content" in columns
            else _build_parsing_steps
        )(string_schema),
        ("*", f"{value_expr} AS typed_value", f"{time_expr} AS typed_time"),
        (*(f"`{name}`" for name in columns), decoded_expr),
    ]


def _build_parsing_steps(fields: str) -> list[SelectList]:
    """Return projections that add `parsed`: the payload's `fields` as strings, or null if it is not a JSON object."""
    return [
        ("*", f"{parse_json_items_sql('payload', fields)} AS items"),
        ("*", f"{extract_single_item_sql('items')} AS parsed"),
    ]


def _build_variant_parsing_steps(fields: str) -> list[SelectList]:
    """Like `_build_parsing_steps`, but read the fields from the already parsed `record_content` variant column.

    Variants reformat numbers and nested values and drop the sign of zero. The raw payload is therefore reparsed
    if the metric value is zero, or if the sensor ID, metric name or status starts like a number or nested value.
    """
    maybe_reformatted = (
        f"""contains('-0123456789[{{"', left(held.{name}, 1)) OR held.{name} = 'Infinity'"""
        for name in ("sensor_id", "metric_name", "status")
    )
    reparse_conditions = [
        "held IS NULL",
        "held.metric_value LIKE '0%' AND try_cast(held.metric_value AS DOUBLE) = 0",
        *maybe_reformatted,
    ]
    return [
        ("*", f"try_cast(record_content AS {fields}) AS held"),
        ("*", f"({' OR '.join(reparse_conditions)}) IS TRUE AS is_doubtful"),
        (
            "*",
            f"CASE WHEN is_doubtful THEN {parse_json_items_sql('payload', fields)} END AS items",
        ),
        (
            "*",
            f"CASE WHEN is_doubtful THEN {extract_single_item_sql('items')} ELSE held END AS parsed",
        ),
    ]

"""Bronze layer: parse raw JSON messages into typed columns and quarantine those that fail to parse."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, format_string, raise_error, when

from gaugeline.functions.payloads import build_decoding_steps
from gaugeline.schemas import MESSAGE_ID_COLUMNS

BRONZE_COLUMNS = (
    *MESSAGE_ID_COLUMNS,
    "sensor_id",
    "metric_name",
    "metric_value",
    "ingestion_timestamp AS last_updated_at",
)
STATUS_COLUMNS = (
    *MESSAGE_ID_COLUMNS,
    "sensor_id",
    "metric_name",
    "metric_value",
    "status",
    "ingestion_timestamp AS ingestion_ts",
)


def decode(messages: DataFrame) -> DataFrame:
    """Add typed fields to raw or landed messages, plus a `fault` column that is null for valid messages."""
    return reduce(
        lambda df, step: df.selectExpr(*step),
        build_decoding_steps(messages.columns),
        messages,
    )


def filter_readable(decoded: DataFrame, strict: bool = False) -> DataFrame:
    """Return the decoded rows with no `fault`. With `strict`, a malformed value or timestamp fails the query."""
    fault = col("fault")
    is_valid = fault.isNull()
    if strict:
        error = raise_error(
            format_string("%s in partition %d at offset %d", fault, *MESSAGE_ID_COLUMNS)
        )
        is_valid = when(fault.isin("bad_value", "bad_time"), error).otherwise(is_valid)
    return decoded.filter(is_valid).drop("fault")


def to_typed_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Return valid messages with their typed fields, without cleaning metric names or deduplicating."""
    return filter_readable(decode(messages), strict)


def typed_messages_sql(
    spark: SparkSession, relation: str, columns: Sequence[str]
) -> str:
    """Build view SQL that selects `columns` from the equivalent of `to_typed_messages` on a catalog relation."""
    steps = build_decoding_steps(spark.table(relation).columns)
    decoded_sql = reduce(
        lambda subquery, step: f"(SELECT {', '.join(step)} FROM {subquery})",
        steps,
        relation,
    )
    return f"SELECT {', '.join(columns)} FROM {decoded_sql} WHERE fault IS NULL"


def bronze_readings(typed: DataFrame) -> DataFrame:
    """Select the message ID, sensor, metric, value and timestamp of each typed message."""
    return typed.selectExpr(*BRONZE_COLUMNS)


def status_readings(typed: DataFrame) -> DataFrame:
    """Select the reading fields of each typed message along with the device-reported status."""
    return typed.selectExpr(*STATUS_COLUMNS)


def deduplicate_messages(df: DataFrame, *columns: str) -> DataFrame:
    """Select the message ID and `columns`, dropping redelivered duplicates. Only these columns are shuffled."""
    return df.select(*MESSAGE_ID_COLUMNS, *columns).distinct()


def quarantine(messages: DataFrame) -> DataFrame:
    """Return each invalid message with its original payload, failure reason and delivery count."""
    reason = when(col("payload").isNull(), "no_payload").otherwise(col("fault"))
    invalid = decode(messages).filter(col("fault").isNotNull())
    return invalid.groupBy(
        *MESSAGE_ID_COLUMNS, "create_time", reason.alias("reason"), "payload"
    ).agg(count("*").alias("deliveries"))

"""Recover quarantined readings whose intended value is unambiguous."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, json_tuple, regexp_replace, when

from gaugeline.functions.parsing import decimal_sql, time_sql
from gaugeline.operators.silver import clean_readings
from gaugeline.schemas import MESSAGE_ID_COLUMNS, READING

# Regex replacements, applied in order. A comma before exactly three digits may be a thousands separator, so it is kept.
VALUE_REPAIRS = {
    "list of one number": (r"\A\[([^,]*)\]\z", "$1"),
    "padding": (r"\A\s+|\s+\z", ""),
    "decimal comma": (r"\A(-?\d+),(\d\d?|\d{4,})\z", "$1.$2"),
}


def repair_readings(quarantine: DataFrame) -> DataFrame:
    """Convert repairable quarantined messages to silver readings, with flags for the repairs applied.

    An unparseable timestamp falls back to the message's `create_time`. Values are never imputed: a message whose
    value still cannot be parsed is dropped.
    """
    fields_by_alias = {f"{name}_text": name for name in READING.names}
    candidates = quarantine.filter(col("reason").isin("bad_value", "bad_time"))
    extracted = candidates.select(
        *MESSAGE_ID_COLUMNS,
        "create_time",
        json_tuple("payload", *fields_by_alias.values()).alias(*fields_by_alias),
    )
    repaired_text = col("metric_value_text")
    for pattern, replacement in VALUE_REPAIRS.values():
        repaired_text = regexp_replace(repaired_text, pattern, replacement)

    parsed_time = expr(time_sql("ingestion_timestamp_text"))
    has_bad_time = isnotnull("ingestion_timestamp_text") & parsed_time.isNull()
    has_bad_value = (
        isnotnull("metric_value_text") & expr(decimal_sql("metric_value_text")).isNull()
    )
    readings = extracted.withColumn("mended", repaired_text).select(
        *MESSAGE_ID_COLUMNS,
        col("sensor_id_text").alias("sensor_id"),
        col("metric_name_text").alias("metric_name"),
        expr(decimal_sql("mended")).alias("metric_value"),
        when(has_bad_time, col("create_time"))
        .otherwise(parsed_time)
        .alias("ingestion_timestamp"),
        has_bad_value.alias("value_repaired"),
        has_bad_time.alias("time_estimated"),
    )
    return clean_readings(
        readings.filter(isnotnull("metric_value") | ~col("value_repaired"))
    )

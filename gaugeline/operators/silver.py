"""Silver layer: cleaned readings in long format, from the stream, the staging table and the wide-format batches."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, lead, lit, when

from gaugeline.functions.parsing import time_sql
from gaugeline.functions.readings import all_not_null, clean_metric_name, is_finite
from gaugeline.operators.bronze import to_typed_messages
from gaugeline.schemas import MEASURE_COLUMNS, MESSAGE_ID_COLUMNS, READING
from gaugeline.storage.scratch import materialize

# When a reading appears in several sources, the first one listed takes precedence.
SOURCE_PRECEDENCE = ("stream", "staging", "batch")
READING_KEYS = ("sensor_id", "metric_name", "ingestion_timestamp")
FILE_VERSION_KEYS = ("file_name", "processed_at")


def clean_readings(readings: DataFrame) -> DataFrame:
    """Drop readings with a null sensor ID and normalize metric names."""
    return readings.filter(col("sensor_id").isNotNull()).withColumn(
        "metric_name", clean_metric_name()
    )


def silver_readings(typed_messages: DataFrame) -> DataFrame:
    """Convert typed messages to cleaned readings."""
    return clean_readings(typed_messages).select(*MESSAGE_ID_COLUMNS, *READING.names)


def messages_to_silver(messages: DataFrame) -> DataFrame:
    return silver_readings(to_typed_messages(messages))


def reading_time() -> Column:
    """Parse a wide row's timestamp, returning null if it is missing or invalid."""
    return expr(time_sql("reading_time"))


def get_file_versions(wide: DataFrame) -> DataFrame:
    """Return one row per converted version of each file, with `is_oldest` and `is_newest` flags."""
    window = Window.partitionBy("file_name").orderBy("processed_at")
    adjacent_by_flag = {
        "is_oldest": lag("processed_at"),
        "is_newest": lead("processed_at"),
    }
    versions = wide.select(*FILE_VERSION_KEYS).distinct()
    return versions.withColumns(
        {
            flag: adjacent.over(window).isNull()
            for flag, adjacent in adjacent_by_flag.items()
        }
    )


def _exclude_versions(wide: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows of file versions that match `condition`.

    Few files are converted twice. Materializing the excluded versions lets Spark see how small that list is and
    broadcast it instead of shuffling the rows.
    """
    excluded = materialize(get_file_versions(wide).filter(condition))
    return wide.join(excluded, list(FILE_VERSION_KEYS), "left_anti").select(
        *wide.columns
    )


def filter_latest_versions(wide: DataFrame) -> DataFrame:
    """Keep the rows of each file's latest version."""
    return _exclude_versions(wide, ~col("is_newest"))


def oldest_versions(wide: DataFrame) -> DataFrame:
    """Keep the rows of each file's first version."""
    return _exclude_versions(wide, ~col("is_oldest"))


def replacements(wide: DataFrame) -> DataFrame:
    """Keep the rows of the latest version of each file that was converted more than once."""
    replacement_versions = materialize(
        get_file_versions(wide).filter(col("is_newest") & ~col("is_oldest"))
    )
    return wide.join(replacement_versions, list(FILE_VERSION_KEYS), "left_semi").select(
        *wide.columns
    )


def wide_to_long(wide: DataFrame) -> DataFrame:
    """Unpivot wide rows into the staging table's format, with one row per non-null measure."""
    id_columns = [
        "sensor_id",
        reading_time().alias("ingestion_timestamp"),
        col("file_name").alias("metadata_filename"),
    ]
    unpivoted = wide.select(
        *id_columns, *(col(name).alias(name.upper()) for name in MEASURE_COLUMNS)
    ).unpivot(
        ["sensor_id", "ingestion_timestamp", "metadata_filename"],
        None,
        "metric_name",
        "metric_value",
    )
    return unpivoted.filter(col("metric_value").isNotNull()).select(
        *READING.names, "metadata_filename"
    )


def merge_sources(stream: DataFrame, staging: DataFrame, batch: DataFrame) -> DataFrame:
    """Union three sources of cleaned readings and deduplicate by sensor, metric and timestamp.

    Keeps the maximum value from the highest-precedence source. `copies` counts the rows across all sources.
    """
    tagged_sources = (
        df.select(*READING.names, lit(name).alias("source"))
        for name, df in zip(SOURCE_PRECEDENCE, (stream, staging, batch))
    )
    candidates = (
        reduce(DataFrame.unionByName, tagged_sources)
        .filter(all_not_null(*READING_KEYS))
        .filter(is_finite("metric_value"))
    )
    per_source = candidates.groupBy(*READING_KEYS).agg(
        *(
            F.max(when(col("source") == name, col("metric_value"))).alias(name)
            for name in SOURCE_PRECEDENCE
        ),
        count("*").alias("copies"),
    )
    source = coalesce(
        *(when(col(name).isNotNull(), name) for name in SOURCE_PRECEDENCE)
    )
    return per_source.select(
        *READING_KEYS,
        coalesce(*SOURCE_PRECEDENCE).alias("metric_value"),
        source.alias("source"),
        "copies",
    )

"""Hourly statistics maintained incrementally, one load at a time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    lit,
    try_element_at,
)

from gaugeline.functions.readings import finite_or_null
from gaugeline.functions.times import date_of, truncate_to_hour, timestamp_literal
from gaugeline.operators import silver, tallies
from gaugeline.schemas import COUNT, DATE, TEXT, TIME, build_schema
from gaugeline.storage.folders import Location
from gaugeline.storage.merges import combine_into
from gaugeline.storage.scratch import create_scratch_folder
from gaugeline.storage.table import Step, Table

HOURLY_KEY_SCHEMA = {
    "sensor_id": TEXT,
    "metric_name": TEXT,
    "observation_hour": TIME,
    "reading_date": DATE,
}


class HourlyStatsTable:
    """Hourly aggregates partitioned by `reading_date`.

    A load is all rows with the same `load_timestamp` date. Applying one rewrites only the partitions its readings
    fall in, however late they arrive.
    """

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        schema = build_schema(
            tallies.schema(**HOURLY_KEY_SCHEMA), load_count=COUNT, last_load_date=DATE
        )
        self.table = Table(spark, location, schema, ["reading_date"])

    def applied_loads(self) -> list[date]:
        return sorted(map(date.fromisoformat, self.table.steps()))

    def refresh(self, staged_df: DataFrame) -> "HourlyStatsTable":
        """Merge the rows that are newer than their load's high-water mark, oldest load first.

        This allows a day to be refreshed while it is still loading. Staging is read once, regardless of how many
        loads are pending. Each load's high-water mark (its latest `load_timestamp`) is committed with its data,
        so an interrupted refresh resumes from the next load.
        """
        watermarks = [Step(*step).moment for step in self.table.steps().items()]
        watermark_by_date = create_map(
            *(
                item
                for watermark in watermarks
                for item in (lit(watermark.date()), timestamp_literal(watermark))
            )
        )
        load_watermark = try_element_at(
            watermark_by_date.cast("map<date, timestamp_ntz>"),
            date_of("load_timestamp"),
        )
        pending_df = staged_df.filter(
            coalesce(col("load_timestamp") > load_watermark, lit(True))
        )
        scratch_table = Table(
            self.spark,
            create_scratch_folder(self.spark, "loads"),
            partition_by=["last_load_date"],
        )
        grouped_by_load = (
            scratch_table.replace(_aggregate_per_load(pending_df))
            .read()
            .groupBy("last_load_date")
        )
        for load_date, reading_dates, new_watermark in sorted(
            grouped_by_load.agg(collect_set("reading_date"), F.max("until")).collect()
        ):
            step = Step.at(load_date.isoformat(), new_watermark)
            combine_into(
                self.table,
                scratch_table.read([load_date]).drop("until"),
                _merge_aggregates,
                step,
                reading_dates,
            )
        return self

    def read(self) -> DataFrame:
        return self.table.read().select(
            "sensor_id",
            "metric_name",
            "observation_hour",
            tallies.mean().alias("avg_reading"),
            col("max_value").alias("max_reading"),
            col("min_value").alias("min_reading"),
            "reading_count",
            "load_count",
            "last_load_date",
        )


def _aggregate_per_load(staged_df: DataFrame) -> DataFrame:
    event_time = col("ingestion_timestamp")
    return (
        silver.clean_readings(staged_df)
        .filter(event_time.isNotNull())
        .withColumns(
            {
                "observation_hour": truncate_to_hour(event_time),
                "reading_date": date_of(event_time),
            }
        )
        .groupBy(*HOURLY_KEY_SCHEMA, date_of("load_timestamp").alias("last_load_date"))
        .agg(
            *tallies.build_partial_aggs(finite_or_null("metric_value")),
            F.max("load_timestamp").alias("until")
        )
        .withColumn("load_count", lit(1).cast("long"))
    )


def _merge_aggregates(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge aggregates with at most one row per key on each side. If both are from the same load, count it once."""
    last_load_date = F.max("last_load_date")
    is_same_load = (count("*") > 1) & (F.min("last_load_date") == last_load_date)
    load_aggs = [
        (F.sum("load_count") - is_same_load.cast("int")).alias("load_count"),
        last_load_date.alias("last_load_date"),
    ]
    return (
        stored.unionByName(new)
        .groupBy(*HOURLY_KEY_SCHEMA)
        .agg(*tallies.build_merge_aggs(), *load_aggs)
    )

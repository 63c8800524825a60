"""Streaming jobs for the deduplicated silver readings and the hourly fact table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.functions.times import HOUR, truncate_to_hour, time_bucket_index
from gaugeline.operators import bronze, silver, tallies
from gaugeline.schemas import COUNT, READING, TEXT, TIME, build_schema
from gaugeline.storage.folders import Location
from gaugeline.storage.merges import combine_into
from gaugeline.storage.scratch import cached
from gaugeline.storage.table import Step, Table
from gaugeline.streaming.job import DeduplicatedLog, StreamJob

LATE_READING = build_schema(
    READING, partition_id=COUNT, message_offset=COUNT, create_time=TIME
)


class SilverDedupJob(StreamJob):
    """Appends readings to silver, deduplicating both redeliveries and readings resent under a new offset."""

    def __init__(self, spark: SparkSession, home: Location):
        super().__init__(spark, home)
        self.silver = DeduplicatedLog(
            spark,
            self.home / "silver",
            READING,
            tuple(READING.names),
            "ingestion_timestamp",
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return silver.messages_to_silver(messages).select(*READING.names)

    def apply(self, batch: DataFrame, step: Step) -> None:
        self.silver.add_new(batch, step)

    def read(self) -> DataFrame:
        return self.silver.read().select(*READING.names)


class HourlyFactsJob(StreamJob):
    """Aggregates readings per sensor and hour. Readings sent more than `lateness` after their hour ends go to `late`.

    Lateness is based on each message's own create time rather than a watermark, so a device with a fast clock cannot
    close the windows of other devices. The fact table is partitioned by `period`, and a micro-batch rewrites the
    partitions it touches: use hourly partitions for a continuous job and daily ones for occasional catch-up runs.
    The period of an existing table must not be changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: Location,
        lateness: timedelta = HOUR,
        period: timedelta = HOUR,
    ):
        super().__init__(spark, home)
        self.lateness, self.period = lateness, period
        schema = tallies.schema(sensor_id=TEXT, obs_hour=TIME, period=COUNT)
        self.facts = Table(spark, self.home / "facts", schema, ["period"])
        self.late = Table(spark, self.home / "late", LATE_READING)

    def prepare(self, messages: DataFrame) -> DataFrame:
        typed_df = bronze.to_typed_messages(messages)
        return typed_df.filter(col("ingestion_timestamp").isNotNull()).select(
            *LATE_READING.names
        )

    def apply(self, batch: DataFrame, step: Step) -> None:
        hour = truncate_to_hour("ingestion_timestamp")
        is_late = col("create_time") - hour > HOUR + self.lateness
        keys = ["sensor_id", "obs_hour", "period"]
        with cached(batch):
            self.late.append(batch.filter(is_late), step)
            on_time_df = batch.filter(~is_late).withColumns(
                {"obs_hour": hour, "period": time_bucket_index(hour, self.period)}
            )
            partial_aggs = on_time_df.groupBy(*keys).agg(
                *tallies.build_partial_aggs(col("metric_value"))
            )
            combine_into(
                self.facts, partial_aggs, tallies.make_aggregate_merger(keys), step
            )

    def read(self) -> DataFrame:
        avg_value = tallies.mean().alias("avg_value")
        return self.facts.read().select(
            "sensor_id", "obs_hour", avg_value, "max_value", "reading_count"
        )

"""Streaming jobs for the current-state tables: the master table, the latest value per metric and the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.functions.readings import all_not_null, health_flag
from gaugeline.functions.times import date_of
from gaugeline.operators import bronze, dashboards, master, silver
from gaugeline.operators.joins import get_max_row_per_key
from gaugeline.operators.series import SERIES_KEYS, TIME, VALUE
from gaugeline.schemas import (
    DATE,
    MASTER,
    MESSAGE,
    MESSAGE_ID_COLUMNS,
    READING,
    build_schema,
)
from gaugeline.storage.folders import Location
from gaugeline.storage.merges import upsert_into
from gaugeline.storage.scratch import create_empty_df
from gaugeline.storage.table import Step, Table
from gaugeline.streaming.job import StreamJob


class MasterMergeJob(StreamJob):
    """Merges each micro-batch into the master table, using one high-water mark for all sensors like the batch job.

    Which late readings are dropped therefore depends on the batch boundaries. `batch_date` is the date on which a
    row's message was sent.
    """

    def __init__(self, spark: SparkSession, home: Location):
        super().__init__(spark, home)
        self.master = Table(
            spark, self.home / "master", build_schema(MASTER, batch_date=DATE)
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        typed_df = bronze.to_typed_messages(messages).withColumn(
            "batch_date", date_of("create_time")
        )
        return typed_df.selectExpr(*bronze.BRONZE_COLUMNS, "batch_date")

    def apply(self, batch: DataFrame, step: Step) -> None:
        self.master.replace(master.merge(self.master.read(), batch), step)

    def read(self) -> DataFrame:
        return self.master.read()


class LatestStateJob(StreamJob):
    """Maintains the latest value per sensor and metric.

    Spark keeps one state row per series, so no reading is dropped for arriving late.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, home: Location):
        super().__init__(spark, home)
        self.state = Table(spark, self.home / "state", READING)

    def prepare(self, messages: DataFrame) -> DataFrame:
        readings = silver.messages_to_silver(messages).filter(
            all_not_null(*READING.names)
        )
        return get_max_row_per_key(
            readings, SERIES_KEYS, [TIME, *MESSAGE_ID_COLUMNS], [VALUE, TIME]
        )

    def apply(self, batch: DataFrame, step: Step) -> None:
        upsert_into(self.state, batch, SERIES_KEYS, step)

    def read(self) -> DataFrame:
        last_updated_at = col(TIME).alias("last_updated_at")
        return self.state.read().select(
            *SERIES_KEYS, VALUE, last_updated_at, health_flag().alias("health_status")
        )


class LiveFeedJob(StreamJob):
    """Maintains a feed of the latest readings, deduplicated by message.

    An evicted reading can never re-enter the feed, so the feed is the only state needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: Location,
        max_rows: int = dashboards.LIVE_FEED_ROWS,
    ):
        super().__init__(spark, home)
        self.rows = max_rows
        self.feed = Table(
            spark,
            self.home / "feed",
            self.prepare(create_empty_df(spark, MESSAGE)).schema,
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return bronze.status_readings(bronze.to_typed_messages(messages))

    def apply(self, batch: DataFrame, step: Step) -> None:
        self.feed.replace(
            dashboards.get_latest_readings(
                self.feed.read().unionByName(batch).distinct(), self.rows
            ),
            step,
        )

    def read(self) -> DataFrame:
        return dashboards.live_feed(self.feed.read(), self.rows)

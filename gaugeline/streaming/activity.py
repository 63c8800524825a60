"""Streaming jobs that sessionize device activity and detect inactive topic partitions."""

import logging
from collections.abc import Callable
from datetime import date, datetime, timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from gaugeline.functions.times import (
    EPOCH,
    HALF_HOUR,
    HOUR,
    MICROSECOND,
    ceil_div,
    date_of,
    from_epoch_micros,
    timedelta_to_micros,
    time_bucket_index,
    timestamp_literal,
    to_epoch_micros,
    utc_now,
)
from gaugeline.schemas import (
    COUNT,
    DATE,
    MESSAGE,
    MESSAGE_ID_COLUMNS,
    TEXT,
    TIME,
    build_schema,
)
from gaugeline.storage.folders import Location
from gaugeline.storage.merges import upsert_into
from gaugeline.storage.table import Step, Table
from gaugeline.streaming.job import DeduplicatedLog, StreamJob

log = logging.getLogger(__name__)

SESSION = build_schema(
    message_key=TEXT, started_at=TIME, ended_at=TIME, message_count=COUNT
)


class SessionizationJob(StreamJob):
    """Groups each key's messages into sessions, separated by inactivity longer than `gap`.

    Open sessions are stored like closed ones and are extended or merged as messages arrive. Messages are
    pre-aggregated by key and `gap`-sized time bucket, so the bucket count bounds the size of each window partition.
    """

    def __init__(self, spark: SparkSession, home: Location, gap: timedelta = HALF_HOUR):
        super().__init__(spark, home)
        self.gap = gap
        self.sessions = Table(
            spark,
            self.home / "sessions",
            build_schema(SESSION, end_day=DATE),
            ["end_day"],
        )
        self._counted = DeduplicatedLog(
            spark,
            self.home / "counted",
            MESSAGE[:-1],
            MESSAGE_ID_COLUMNS,
            "create_time",
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.filter(col("message_key").isNotNull()).drop("payload")

    def apply(self, batch: DataFrame, step: Step) -> None:
        new_messages = self._counted.add_new(batch, step)
        partials = new_messages.groupBy(
            "message_key", time_bucket_index("create_time", self.gap)
        ).agg(
            F.min("create_time").alias("started_at"),
            F.max("create_time").alias("ended_at"),
            count("*").alias("message_count"),
        )
        days = self._days_within_reach(new_messages)
        merged = self._join(
            self.sessions.read(days)
            .select(*SESSION.names)
            .union(partials.select(*SESSION.names))
        )
        self.sessions.replace(
            merged.withColumn("end_day", date_of("ended_at")), step, days
        )

    def read(self) -> DataFrame:
        return self.sessions.read().select(*SESSION.names)

    def _days_within_reach(self, new_messages: DataFrame) -> list[str]:
        """Return the partitions whose sessions may end late enough to be affected by the new messages."""
        stored_days = self.sessions.partitions()
        earliest = (
            new_messages.agg(F.min("create_time")).first()[0] if stored_days else None
        )
        return [
            day
            for day in stored_days
            if earliest and date.fromisoformat(day) >= (earliest - self.gap).date()
        ]

    def _join(self, partial_sessions: DataFrame) -> DataFrame:
        key_window = Window.partitionBy("message_key").orderBy("started_at", "ended_at")
        prev_max_end = F.max("ended_at").over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_start = when(
            col("started_at") - prev_max_end <= self.gap, None
        ).otherwise(col("started_at"))
        return (
            partial_sessions.withColumn("opens_at", session_start)
            .withColumn("started_at", F.max("opens_at").over(key_window))
            .groupBy("message_key", "started_at")
            .agg(
                F.max("ended_at").alias("ended_at"),
                F.sum("message_count").alias("message_count"),
            )
        )


class ArrivalMonitorJob(StreamJob):
    """Counts each partition's messages in the `lookback` window before every check from `first` through `last`.

    Spark's state holds one count per check and partition, so it is bounded by the monitored period. Messages outside
    the period are counted under a sentinel check at either end, so that their partitions are still tracked.

    Inactivity is logged once per check, when the check is due: either a later message has arrived, or the stream is
    idle and `clock` has passed the check time. This ensures that a full topic outage is also reported.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        home: Location,
        first: datetime,
        last: datetime,
        interval: timedelta = HALF_HOUR,
        lookback: timedelta = HOUR,
        clock: Callable[[], datetime] = utc_now,
    ):
        super().__init__(spark, home)
        self._origin = timedelta_to_micros(first - EPOCH)
        self._interval = timedelta_to_micros(interval)
        self._lookback = timedelta_to_micros(lookback)
        self._checks = (last - first) // interval + 1
        schema = build_schema(
            partition_id=COUNT, check=COUNT, recent_records=COUNT, newest=TIME
        )
        self.counts = Table(spark, self.home / "counts", schema)
        self._clock, self._reported, self._reporting = (
            clock,
            Table(spark, self.home / "reported"),
            Lock(),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        elapsed = to_epoch_micros("create_time") - self._origin
        first_check = ceil_div(elapsed, self._interval)
        last_check = ceil_div(elapsed + self._lookback, self._interval) - 1
        check_indexes = when(
            first_check <= last_check, sequence(first_check, last_check)
        )
        return (
            messages.withColumn("check", explode_outer(check_indexes))
            .groupBy(
                "partition_id",
                least(greatest("check", lit(-1)), lit(self._checks)).alias("check"),
            )
            .agg(
                count("*").alias("recent_records"), F.max("create_time").alias("newest")
            )
        )

    def apply(self, batch: DataFrame, step: Step) -> None:
        upsert_into(self.counts, batch, ["partition_id", "check"], step)
        if max_event_time := self.counts.read().agg(F.max("newest")).first()[0]:
            self._report_checks_before(max_event_time)

    def on_idle(self) -> None:
        self._report_checks_before(self._clock())

    def read(self) -> DataFrame:
        """Return one row per check for each partition seen so far, including checks with no messages."""
        counts = self.counts.read()
        checks = explode(sequence(lit(0).cast("long"), lit(self._checks - 1)))
        expected = counts.select("partition_id").distinct().withColumn("check", checks)
        return expected.join(counts, ["partition_id", "check"], "left").select(
            from_epoch_micros(col("check") * self._interval + self._origin).alias(
                "as_of"
            ),
            "partition_id",
            zeroifnull("recent_records").alias("recent_records"),
            isnotnull("recent_records").alias("healthy"),
        )

    def _report_checks_before(self, cutoff: datetime) -> None:
        num_due = min(
            -((self._origin - timedelta_to_micros(cutoff - EPOCH)) // self._interval),
            self._checks,
        )
        with self._reporting:
            num_reported = self._reported.steps().get("checks", 0)
            if num_due <= num_reported:
                return
            first, last = (
                EPOCH + (self._origin + check * self._interval) * MICROSECOND
                for check in (num_reported, num_due - 1)
            )
            due_checks = self.read().filter(
                col("as_of").between(timestamp_literal(first), timestamp_literal(last))
            )
            partition, as_of = (
                when(~col("healthy"), col(name)) for name in ("partition_id", "as_of")
            )
            stats = due_checks.agg(
                count("*"), count_distinct(partition), count(as_of), F.max(as_of)
            )
            num_rows, num_inactive, num_failed, last_failed_at = stats.first()
            if not num_rows:
                log.warning("No message at all had arrived by the check at %s", last)
            elif num_failed:
                log.warning(
                    "%d partitions were silent at %d checks in all, the last at %s",
                    num_inactive,
                    num_failed,
                    last_failed_at,
                )
            self._reported.record(Step("checks", num_due))

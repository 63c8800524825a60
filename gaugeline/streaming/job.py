"""Shared infrastructure for streaming jobs: checkpointing, triggers and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugeline.functions.times import date_of
from gaugeline.schemas import DATE, build_schema
from gaugeline.session import session_settings
from gaugeline.sources.topic import Replay
from gaugeline.storage.folders import Folder, Location
from gaugeline.storage.merges import filter_by, likely_copies, without_stored
from gaugeline.storage.scratch import cached
from gaugeline.storage.table import Step, Table

# Let AQE also coalesce the small partitions of cached results, so that a small batch writes few files.
CACHE_COALESCING_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
# For jobs that store raw messages. Shuffled JSON costs so much memory and CPU per byte that the default partition size
# would leave most cores waiting on a straggler task. The cached ids are too short-lived to be worth compressing.
RAW_MESSAGE_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
# A task that covers one time range writes to few partitions. Keeping a file open for each avoids sorting its rows.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
# Placeholder `day` partition value for rows that a log has rejected. These directories are never part of a commit.
REJECTED = "turned_away"


class StreamJob(ABC):
    """Base class for jobs that update tables under `home` from a message stream and resume from a checkpoint."""

    output_mode = "append"
    needs_sending_order = False

    def __init__(self, spark: SparkSession, home: Location):
        self.spark = spark
        self.home = Folder.at(spark, home)

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before `foreachBatch`."""
        return messages

    @abstractmethod
    def apply(self, batch: DataFrame, step: Step) -> None:
        """Write one micro-batch. After a failure, Spark retries with the same rows and the same `step`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def start(
        self, messages: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query with the given trigger interval or, without one, run until all available messages are read."""
        checkpoint = self.home / "checkpoint"
        # Batch ids restart with a new checkpoint, so each checkpoint gets its own writer id.
        if not checkpoint.has("writer"):
            checkpoint.write_text("writer", f"stream-{uuid4().hex}")
        writer_id = checkpoint.read_text("writer")
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": f"{every.total_seconds()} seconds"}
        )
        return (
            self.prepare(messages)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch, batch_id: self._apply_whole(
                    batch, Step(writer_id, batch_id)
                )
            )
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint.uri)
        )

    def on_idle(self) -> None:
        """Hook called when all available messages have been processed, even if there were none."""

    def catch_up(self, messages: DataFrame) -> Self:
        """Process the backlog in as many micro-batches as the source's rate limit requires, then stop."""
        self.start(messages).awaitTermination()
        self.on_idle()
        return self

    def replay(self, recording: Replay) -> Self:
        """Replay recorded messages batch by batch, then stop."""
        recording.feed(self.start(recording.stream, every=timedelta(0)))
        return self

    def follow(self, messages: DataFrame, every: timedelta) -> None:
        """Process messages as they arrive, until the query is stopped."""
        query = self.start(messages, every)
        while not query.awaitTermination(max(every.total_seconds(), 1)):
            if (
                query.status["message"].startswith("Waiting")
                and not query.status["isDataAvailable"]
            ):
                self.on_idle()

    def compact(self, min_writes: int = 2) -> None:
        """Compact each partition of the job's tables into a single write. The job must be stopped.

        This is optional: a running job compacts small writes automatically, leaving a few dozen per partition.
        """
        for table in vars(self).values():
            if isinstance(table, Table):
                table.compact(min_writes)

    def _apply_whole(self, batch: DataFrame, step: Step) -> None:
        with session_settings(batch.sparkSession, CACHE_COALESCING_CONF):
            if self.output_mode == "append":
                return self.apply(batch, step)
            # The state store advances only if the batch is fully materialized, even when it is already committed.
            with cached(batch):
                batch.count()
                self.apply(batch, step)


class DeduplicatedLog(Table):
    """An append-only table deduplicated by key and partitioned by the date of `time`, which duplicates must share."""

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        schema: StructType,
        keys: tuple[str, ...],
        time: str,
    ):
        super().__init__(
            spark, location, build_schema(schema, day=DATE), ["day"], rebalance=False
        )
        self._keys, self._time = keys, time

    def add_new(self, df: DataFrame, step: Step) -> DataFrame:
        """Append and return one row per new key. Retrying the latest step returns the same rows."""
        with cached(df), cached(self.distinct(df)) as deduplicated_df:
            return self.add_distinct(deduplicated_df, step)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate a micro-batch. The only shuffle is by time range, which gives few files and aids data skipping."""
        dedup_columns = list(dict.fromkeys([self._time, *self._keys]))
        return df.repartitionByRange(*dedup_columns).dropDuplicates(dedup_columns)

    def add_distinct(
        self, df: DataFrame, step: Step, ids: DataFrame | None = None
    ) -> DataFrame:
        """Like `add_new`, for rows already deduplicated by `distinct`.

        `ids`, if given, must cover all rows of `df` and is scanned several times. Otherwise `df` itself is.
        """
        if not self.has_applied(step):
            new_df = without_stored(
                self, df if ids is None else ids, self._keys, self._time
            )(df)
            self.append(new_df.withColumn("day", date_of(self._time)), step)
        return self.read_last_written()


class FilteredDeduplicatedLog(DeduplicatedLog):
    """A `DeduplicatedLog` that stores only rows matching `predicate`.

    Rejected rows are staged outside the table as part of the same write.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        schema: StructType,
        keys: tuple[str, ...],
        time: str,
        predicate: Column,
    ):
        super().__init__(spark, location, schema, keys, time)
        self._wanted = predicate
        self._set_aside: list[str] = []

    def add_distinct(
        self, df: DataFrame, step: Step, ids: DataFrame | None = None
    ) -> DataFrame:
        """Append new rows, and also stage the `ids` of already stored rows as rejected.

        A row with only its id columns set must not match `predicate`.
        """
        if ids is None or self.has_applied(step) or not self.has_files():
            return super().add_distinct(df, step, ids)
        with cached(likely_copies(self, ids, self._keys, self._time)) as duplicates:
            new_df = filter_by(duplicates, "left_anti")(df)
            existing_ids = filter_by(duplicates, "left_semi")(ids)
            self.append(
                new_df.unionByName(existing_ids, allowMissingColumns=True).withColumn(
                    "day", date_of(self._time)
                ),
                step,
            )
        return self.read_last_written()

    @contextmanager
    def turned_away(self, ids: DataFrame) -> Iterator[DataFrame]:
        """Yield the `ids` that this instance has just rejected, and delete their staged files on exit.

        The files are read with the SparkSession of `ids`, since a micro-batch has its own session.
        """
        folders, self._set_aside = [self.folder / name for name in self._set_aside], []
        reader = ids.sparkSession.read.schema(ids.schema)
        try:
            yield (
                reader.parquet(*(folder.pattern for folder in folders))
                if folders
                else ids.limit(0)
            )
        finally:
            for folder in folders:
                folder.system.delete_dir(folder.path)

    def _write(self, df: DataFrame, merges: int = 0) -> list[str]:
        if merges:
            return super()._write(df, merges)
        partition_value = when(self._wanted, col("day").cast("string")).otherwise(
            REJECTED
        )
        with session_settings(df.sparkSession, CONCURRENT_WRITERS_CONF):
            written_dirs = super()._write(df.withColumn("day", partition_value))
        self._set_aside += self._within(written_dirs, [REJECTED])
        return [name for name in written_dirs if name not in self._set_aside]

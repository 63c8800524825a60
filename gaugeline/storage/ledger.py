"""Persistent tracking of the files a job has claimed, so that each file is processed once."""

import time
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.functions.times import timestamp_literal
from gaugeline.schemas import COUNT, TEXT, TIME, build_schema
from gaugeline.storage.folders import (
    FileEntry,
    Folder,
    Location,
    decode_name_column,
    list_files,
)
from gaugeline.storage.scratch import cached
from gaugeline.storage.table import Step, Table

LEDGER_SCHEMA = build_schema(
    stored_name=TEXT, size=COUNT, modified_ns=COUNT, taken_at=TIME
)


class PollingPolicy(NamedTuple):
    """Timeout and poll interval used while waiting for the first new file."""

    timeout: timedelta = timedelta(minutes=10)
    poll_interval: timedelta = timedelta(minutes=1)


DEFAULT_POLLING = PollingPolicy()
NO_WAIT_POLLING = PollingPolicy(timeout=timedelta(0))


class FileClaim(NamedTuple):
    """The files claimed for one run. Writes that use `step` are idempotent when the run is retried."""

    step: Step
    taken_at: datetime
    files: DataFrame


class FileLedger:
    """Discovers new files in a watched folder and assigns them to claims.

    With `retake_replaced`, a file whose size or modification time has changed is treated as new. Otherwise each file
    name is claimed only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        source_dir: Folder,
        pattern: str,
        retake_replaced: bool = False,
    ):
        self.spark = spark
        self.watched = source_dir
        self.pattern = pattern
        self._identity = list(FileEntry._fields) if retake_replaced else ["stored_name"]
        self._table = Table(spark, location, LEDGER_SCHEMA)

    def claims(
        self, run_time: datetime, polling: PollingPolicy = NO_WAIT_POLLING
    ) -> Iterator[FileClaim]:
        """Yield any unfinished claim from an interrupted run, then a claim for any new files.

        A claim is persisted before it is yielded and marked finished once the caller's loop body completes.
        """
        if self._table.steps().get("finished", 0) < self._claims_made():
            yield from self._latest_claim(
                self._table.read_last_written().first().taken_at
            )
            polling = NO_WAIT_POLLING
        deadline = time.monotonic() + polling.timeout.total_seconds()
        while not self._claim_new_files(run_time):
            if (remaining := deadline - time.monotonic()) <= 0:
                return
            time.sleep(min(remaining, polling.poll_interval.total_seconds()))
        yield from self._latest_claim(run_time)

    def taken(self) -> DataFrame:
        """Return the `file_name` and claim time (`taken_at`) of every file claimed so far."""
        return self._table.read().select(
            decode_name_column(col("stored_name")).alias("file_name"), "taken_at"
        )

    def _claims_made(self) -> int:
        return self._table.steps().get("claim", 0)

    def _claim_new_files(self, run_time: datetime) -> bool:
        listed_files = list_files(self.spark, self.watched, self.pattern)
        with cached(
            listed_files.join(self._table.read(), self._identity, "left_anti")
        ) as new_files:
            if new_files.isEmpty():
                return False
            step = Step("claim", self._claims_made() + 1)
            self._table.append(
                new_files.withColumn("taken_at", timestamp_literal(run_time)), step
            )
        return True

    def _latest_claim(self, taken_at: datetime) -> Iterator[FileClaim]:
        claim_number = self._claims_made()
        yield FileClaim(
            Step("claim", claim_number),
            taken_at,
            self._table.read_last_written().drop("taken_at"),
        )
        self._table.record(Step("finished", claim_number))

"""Publish Parquet batch files to the data lake zones, and compact them into a table."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    lit,
    when,
)

from gaugeline.functions.readings import finite_or_null
from gaugeline.functions.times import date_of
from gaugeline.jobs.intake import archive_files
from gaugeline.operators.silver import reading_time
from gaugeline.session import session_settings
from gaugeline.sources.batch_files import PARQUET_BATCH_PATTERN, read_batch_files
from gaugeline.storage.folders import (
    FileEntry,
    Folder,
    Location,
    for_each_file,
    list_files,
)
from gaugeline.storage.ledger import (
    DEFAULT_POLLING,
    FileClaim,
    FileLedger,
    PollingPolicy,
)
from gaugeline.storage.table import Table

ZONES = ("raw", "curated")


class LakeIngestionJob:
    """Polls `landing` for Parquet batch files, then uploads them to the lake zones and archives them under `home`."""

    def __init__(self, spark: SparkSession, landing: Location, home: Location):
        self.spark = spark
        self.landing = Folder.at(spark, landing)
        self.home = Folder.at(spark, home)
        self.zones = [self.home / "lake" / zone for zone in ZONES]
        self.archive = self.home / "archive"
        self._ledger = FileLedger(
            spark,
            self.home / "ledger",
            self.landing,
            PARQUET_BATCH_PATTERN,
            retake_replaced=True,
        )

    def run(self, run_time: datetime, polling: PollingPolicy = DEFAULT_POLLING) -> bool:
        """Resume any interrupted run, then start a new one if a batch file arrives before the polling timeout.

        Every step is idempotent, so an interrupted run is retried from the first step with its original files
        and run time. Return whether anything ran.
        """
        did_run = False
        for claim in self._ledger.claims(run_time, polling):
            for step in self.steps():
                step(claim)
            did_run = True
        return did_run

    def steps(self) -> list[Callable[[FileClaim], None]]:
        return [self.upload, self.clear_landing]

    def upload(self, claim: FileClaim) -> None:
        upload(self.spark, self.landing, self.zones, claim.files)

    def clear_landing(self, claim: FileClaim) -> None:
        archive_files(self.landing, claim.files, self.archive)

    def holdings(self) -> DataFrame:
        """Return row counts per zone and archive, and the curated sensor count, for each file with readable rows."""
        locations = dict(zip((*ZONES, "archived"), (*self.zones, self.archive)))
        location_dfs = (
            read_batch_files(self.spark, folder, ignoreCorruptFiles=True).withColumn(
                "place", lit(location_name)
            )
            for location_name, folder in locations.items()
        )
        row_counts = (
            count_if(col("place") == location_name).alias(f"{location_name}_rows")
            for location_name in locations
        )
        sensor_count = count_distinct(
            when(col("place") == "curated", col("sensor_id"))
        ).alias("sensor_count")
        return (
            reduce(DataFrame.union, location_dfs)
            .groupBy("file_name")
            .agg(*row_counts, sensor_count)
        )


def upload(
    spark: SparkSession,
    landing: Folder,
    zones: Sequence[Folder],
    files: DataFrame | None = None,
) -> None:
    """Copy the listed files (default: all Parquet files) that are still in `landing` to every zone, keeping names.

    Executors copy the raw bytes without decoding them. Each file is written atomically and overwrites any existing
    file with the same name, so an interrupted upload can be completed by rerunning it.
    """

    def copy_to_zones(entry: FileEntry) -> None:
        if landing.holds(entry):
            for zone in zones:
                landing.copy(entry.stored_name, zone)

    for_each_file(
        list_files(spark, landing, "*.parquet") if files is None else files,
        copy_to_zones,
    )


def summarize_zone_files(df: DataFrame) -> DataFrame:
    """Return summary statistics for each file in a zone."""
    return df.groupBy("file_name").agg(
        F.max("processed_at").alias("processed_at"),
        count("*").alias("row_count"),
        count_distinct("sensor_id").alias("sensor_count"),
        F.max(finite_or_null("temperature")).alias("max_temperature"),
    )


def compact(
    spark: SparkSession, zone: Folder, target: Location, file_bytes: int = 256 << 20
) -> Table:
    """Compact a zone's small files into a table partitioned by `reading_date`.

    Each partition gets one file per `file_bytes` of shuffle data. The new files become visible to readers only
    after their row count is validated, and the source zone is not modified.
    """
    df = read_batch_files(spark, zone).withColumn(
        "reading_date", date_of(reading_time())
    )
    table = Table(spark, target, partition_by=["reading_date"])
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(file_bytes)}
    ):
        return table.replace(df, expected_rows=df.count())


def summarize_date_partitions(compacted_table: Table) -> DataFrame:
    """Return row, sensor and file counts for each date partition of a compacted table."""
    df = compacted_table.read().withColumn("stored_file", input_file_name())
    return df.groupBy("reading_date").agg(
        count("*").alias("row_count"),
        count_distinct("file_name").alias("source_files"),
        count_distinct("sensor_id").alias("sensor_count"),
        count_distinct("stored_file").alias("stored_files"),
    )

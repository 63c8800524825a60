"""Wait for batch files to arrive, ingest each file exactly once and archive only the ingested files."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from gaugeline.functions.times import timestamp_literal
from gaugeline.schemas import COUNT, TEXT, TIME, build_schema
from gaugeline.sources.batch_files import CSV_BATCH_PATTERN
from gaugeline.sources.csv_files import read_lines
from gaugeline.storage.folders import (
    FileEntry,
    Folder,
    Location,
    decode_name_column,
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

REPLACED_SUFFIX = "_replaced"


def archive_files(source: Folder, files: DataFrame, archive: Folder) -> None:
    """Move the listed files to `archive`, skipping any that were already moved or replaced by a newer delivery.

    The archive holds the latest delivery of each file name. To avoid data loss, the previous version is first moved
    to a hidden subdirectory whose name starts with the modification time of the file that replaces it.
    """

    def archive_file(entry: FileEntry) -> None:
        if source.holds(entry):
            if archive.has(entry.stored_name):
                archive.move(
                    entry.stored_name,
                    archive / REPLACED_SUFFIX / f"{entry.modified_ns}-{uuid4().hex}",
                )
            source.move(entry.stored_name, archive)

    for_each_file(files, archive_file)


class FileIngestionJob:
    """Claims matching files in `landing`, records their line counts under `home` and moves them to `archive`."""

    def __init__(
        self,
        spark: SparkSession,
        landing: Location,
        archive: Location,
        home: Location,
        pattern: str = CSV_BATCH_PATTERN,
    ):
        self.spark = spark
        self.landing, self.archive, home = (
            Folder.at(spark, location) for location in (landing, archive, home)
        )
        self.taken = Table(
            spark,
            home / "taken",
            build_schema(file_name=TEXT, taken_at=TIME, line_count=COUNT),
        )
        self._ledger = FileLedger(spark, home / "ledger", self.landing, pattern)

    def run(self, run_time: datetime, polling: PollingPolicy = DEFAULT_POLLING) -> int:
        """Ingest new files and return the file count. This is a no-op if none arrive before the polling timeout."""
        file_count = 0
        for claim in self._ledger.claims(run_time, polling):
            if not self.taken.has_applied(claim.step):
                self.taken.append(self._measure(claim), claim.step)
            archive_files(self.landing, claim.files, self.archive)
            file_count += claim.files.count()
        return file_count

    def report(self) -> DataFrame:
        """Return each file's state: `archived` if ingested, else `waiting` if it matches the pattern, else `ignored`."""
        all_files_df, matching_df = (
            _decode_file_names(list_files(self.spark, self.landing, pattern))
            for pattern in ("*", self._ledger.pattern)
        )
        landing_df = all_files_df.join(
            matching_df.withColumn("state", lit("waiting")), "file_name", "left"
        ).fillna("ignored")
        state = when(col("taken_at").isNotNull(), "archived").otherwise(col("state"))
        return landing_df.join(self.taken.read(), "file_name", "full").withColumn(
            "state", state
        )

    def _measure(self, claim: FileClaim) -> DataFrame:
        lines_df = read_lines(self.landing, claim.files)
        with_empty_files_df = lines_df.unionByName(
            _decode_file_names(claim.files), allowMissingColumns=True
        )
        return with_empty_files_df.groupBy("file_name").agg(
            timestamp_literal(claim.taken_at).alias("taken_at"),
            count_if(col("line_text") != "").alias("line_count"),
        )


def _decode_file_names(files: DataFrame) -> DataFrame:
    return files.select(decode_name_column(col("stored_name")).alias("file_name"))

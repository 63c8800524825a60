"""Bulk-load staged CSV files into the typed staging table."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from gaugeline import schemas
from gaugeline.functions.times import timestamp_literal
from gaugeline.sources.csv_files import BAD_LINE_SCHEMA, read_csv
from gaugeline.storage.folders import Folder, Location, list_files
from gaugeline.storage.ledger import FileClaim, FileLedger
from gaugeline.storage.scratch import cached, materialize
from gaugeline.storage.table import Table

log = logging.getLogger(__name__)


def validate_stage(spark: SparkSession, stage: Location) -> DataFrame:
    """Return every line that would cause its file to be rejected. This is a dry run: nothing is loaded or recorded."""
    folder = Folder.at(spark, stage)
    with read_csv(folder, list_files(spark, folder), schemas.READING) as lines:
        return materialize(lines.bad)


class StageLoader:
    """Loads each file into `staging` atomically, once per file name. `errors` records why files were rejected."""

    def __init__(self, spark: SparkSession, stage: Location, home: Location):
        self.spark = spark
        self.stage = Folder.at(spark, stage)
        home = Folder.at(spark, home)
        self.staging = Table(spark, home / "readings", schemas.STAGED_READING)
        self.errors = Table(spark, home / "errors", BAD_LINE_SCHEMA)
        self._ledger = FileLedger(spark, home / "ledger", self.stage, "*")

    def run(self, run_time: datetime) -> "StageLoader":
        """Resume any interrupted load, then load new files with `run_time` as their load timestamp."""
        for claim in self._ledger.claims(run_time):
            if not self.staging.has_applied(claim.step):
                self._load(claim)
        return self

    def report(self) -> DataFrame:
        """Return the load history: the outcome, row counts and first bad line of each claimed file."""
        row_counts_df = (
            self.staging.read()
            .groupBy(col("metadata_filename").alias("file_name"))
            .count()
        )
        error_summary_df = (
            self.errors.read()
            .groupBy("file_name")
            .agg(
                count("*").alias("bad_lines"),
                F.min(struct("line_number", "reason")).alias("first"),
            )
        )
        outcome = (
            when(isnotnull("bad_lines"), "rejected")
            .when(isnull("count"), "empty")
            .otherwise("loaded")
        )
        files_df = (
            self._ledger.taken()
            .join(row_counts_df, "file_name", "left")
            .join(error_summary_df, "file_name", "left")
        )
        return files_df.select(
            "file_name",
            col("taken_at").alias("load_timestamp"),
            outcome.alias("outcome"),
            zeroifnull("count").alias("rows_loaded"),
            zeroifnull("bad_lines").alias("bad_lines"),
            col("first.line_number").alias("first_bad_line"),
            col("first.reason").alias("first_reason"),
        )

    def _load(self, claim: FileClaim) -> None:
        """Load the claimed files, revalidating their lines on every attempt.

        A file that was replaced after being claimed is rejected with that reason.
        """
        with read_csv(self.stage, claim.files, schemas.READING) as lines, cached(
            lines.bad
        ) as bad_lines_df:
            if self.errors.has_applied(claim.step):
                reported_files_df = self.errors.read().select("file_name").distinct()
                self.errors.append(
                    bad_lines_df.join(reported_files_df, "file_name", "left_anti")
                )
            else:
                self.errors.append(bad_lines_df, claim.step)
            rejected_files_df = bad_lines_df.select("file_name").distinct()
            valid_df = lines.good.join(
                rejected_files_df, "file_name", "left_anti"
            ).select(
                *schemas.READING.names,
                col("file_name").alias("metadata_filename"),
                timestamp_literal(claim.taken_at).alias("load_timestamp"),
            )
            self.staging.append(valid_df, claim.step)
            if rejected_count := rejected_files_df.count():
                log.warning(
                    "Rejected %d of %d files; see %s",
                    rejected_count,
                    claim.files.count(),
                    self.errors.folder.uri,
                )

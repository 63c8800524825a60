"""Convert wide-format CSV batch files to Parquet, and aggregate them into hourly statistics."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, zeroifnull

from gaugeline import schemas
from gaugeline.functions.times import timestamp_literal
from gaugeline.operators import gold, silver
from gaugeline.sources.batch_files import CSV_BATCH_PATTERN, write_batch_files
from gaugeline.sources.csv_files import BAD_LINE_SCHEMA, read_csv
from gaugeline.storage.folders import Folder, Location, decode_name_column
from gaugeline.storage.ledger import FileClaim, FileLedger
from gaugeline.storage.table import Table


class CsvToParquetJob:
    """Converts each CSV file in `landing` to one Parquet file in `output`, for the scheduled pipeline to pick up.

    `output` defaults to the landing directory. Malformed lines go to the `quarantine` table under `home`. A
    redelivered file is converted again with a later `processed_at`, overwriting its previous Parquet file.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: Location,
        home: Location,
        output: Location | None = None,
        pattern: str = CSV_BATCH_PATTERN,
    ):
        self.spark = spark
        self.landing, self.output, home = (
            Folder.at(spark, location)
            for location in (landing, output or landing, home)
        )
        quarantine_schema = schemas.build_schema(
            BAD_LINE_SCHEMA, processed_at=schemas.TIME
        )
        self.quarantine = Table(spark, home / "quarantine", quarantine_schema)
        self._ledger = FileLedger(
            spark, home / "ledger", self.landing, pattern, retake_replaced=True
        )

    def run(
        self, run_time: datetime, release: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Convert new files. Once the output is written, call `release` with their listing to archive or delete them."""
        for claim in self._ledger.claims(run_time):
            if not self.quarantine.has_applied(claim.step):
                self._convert(claim)
            if release:
                release(claim.files)

    def report(self) -> DataFrame:
        """Return the `conversions` count and the latest `processed_at` and `bad_lines` for each Parquet `file_name`."""
        last_processed_at = F.max("taken_at").alias("processed_at")
        conversions_df = (
            self._ledger.taken()
            .groupBy("file_name")
            .agg(count("*").alias("conversions"), last_processed_at)
        )
        bad_counts_df = (
            self.quarantine.read().groupBy("file_name", "processed_at").count()
        )
        return conversions_df.join(
            bad_counts_df, ["file_name", "processed_at"], "left"
        ).select(
            _parquet_file_name(col("file_name")),
            "conversions",
            "processed_at",
            zeroifnull("count").alias("bad_lines"),
        )

    def _convert(self, claim: FileClaim) -> None:
        """Convert the claimed files. The quarantine is written last, so its commit also marks the output complete."""
        processed_at = timestamp_literal(claim.taken_at).alias("processed_at")
        with read_csv(self.landing, claim.files, schemas.WIDE_ROW) as parsed:
            claimed_df = claim.files.select(
                decode_name_column(col("stored_name")).alias("file_name")
            )
            unchanged_df = claimed_df.join(
                parsed.bad.filter(col("reason") == "replaced"), "file_name", "left_anti"
            )
            output_name = _parquet_file_name(col("file_name"))
            write_batch_files(
                parsed.good.select(*schemas.WIDE_ROW.names, processed_at, output_name),
                self.output,
                unchanged_df.select(output_name),
            )
            self.quarantine.append(parsed.bad.select("*", processed_at), claim.step)


def _parquet_file_name(csv_name: Column) -> Column:
    return regexp_replace(csv_name, r"\.csv\z", ".parquet").alias("file_name")


def rebuild_hourly_gold(
    converted_df: DataFrame, staging_table: Table, hourly_table: Table
) -> None:
    """Overwrite `staging_table` with the unpivoted rows, then rebuild the aggregates in `hourly_table` from it."""
    staging_table.replace(silver.wide_to_long(converted_df))
    hourly_table.replace(
        gold.aggregate_hourly_with_health(silver.clean_readings(staging_table.read()))
    )

"""Queries that run the file ingestion jobs against the deliveries recorded in a data directory."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaugeline import schemas
from gaugeline.functions.times import DAY, date_of, timestamp_literal
from gaugeline.jobs import lake
from gaugeline.jobs.conversion import CsvToParquetJob, rebuild_hourly_gold
from gaugeline.jobs.intake import FileIngestionJob
from gaugeline.jobs.restatement import RestatementJob
from gaugeline.jobs.retention import StagingRetention
from gaugeline.jobs.scheduled import ScheduledPipeline
from gaugeline.jobs.staging import StageLoader, validate_stage
from gaugeline.operators import gold, silver
from gaugeline.plans.periods import INTAKE_RUN_TIMES, RETENTION_CUTOFF, RUN_TIME
from gaugeline.session import run_concurrently
from gaugeline.sources.batch_files import read_batch_files
from gaugeline.sources.deliveries import (
    DropFolder,
    get_earliest_deliveries,
    get_latest_deliveries,
)
from gaugeline.sources.tables import read_table, build_table_sql
from gaugeline.storage.folders import Folder
from gaugeline.storage.ledger import NO_WAIT_POLLING
from gaugeline.storage.scratch import create_scratch_folder
from gaugeline.storage.table import Step, Table


def _create_stage_folder(spark: SparkSession, data_dir: str) -> Folder:
    """Create a stage folder containing the earliest delivery of each file."""
    return (
        DropFolder(spark)
        .deliver_text(
            get_earliest_deliveries(read_table(spark, data_dir, "stage_files"))
        )
        .folder
    )


def _create_parquet_batch_folder(spark: SparkSession, data_dir: str) -> Folder:
    """Create a folder containing the latest version of each Parquet batch file."""
    latest_df = silver.filter_latest_versions(
        read_table(spark, data_dir, "wide_readings")
    )
    return DropFolder(spark).deliver_parquet(latest_df).folder


def _run_batch_conversion(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> CsvToParquetJob:
    landing = DropFolder(spark).deliver_text(
        get_latest_deliveries(read_table(spark, data_dir, "batch_files"))
    )
    conversion_job = CsvToParquetJob(
        spark,
        landing.folder,
        create_scratch_folder(spark, "conversion"),
        create_scratch_folder(spark, "converted"),
    )
    conversion_job.run(run_time, release=landing.discard)
    return conversion_job


def scheduled_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the scheduled pipeline once on copies of the history and master tables and return per-sensor analytics."""
    landing, stage = run_concurrently(
        spark,
        lambda: _create_parquet_batch_folder(spark, data_dir),
        lambda: _create_stage_folder(spark, data_dir),
    )
    pipeline = ScheduledPipeline(
        spark,
        landing,
        stage,
        messages=build_table_sql(data_dir, "sensor_messages"),
        home=create_scratch_folder(spark, "site"),
        schema_prefix=f"run_{uuid4().hex}_",
        staged_before=read_table(spark, data_dir, "staged_readings"),
    )
    run_concurrently(
        spark,
        lambda: pipeline.history.start_from(
            read_table(spark, data_dir, "sensor_history")
        ),
        lambda: pipeline.warehouse.master.replace(
            read_table(spark, data_dir, "sensor_master")
        ),
    )
    pipeline.run(run_time, NO_WAIT_POLLING)
    return gold.sensor_analytics(
        pipeline.warehouse.master.read(), pipeline.history.read()
    )


def batch_conversion(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Convert the latest delivery of each CSV batch file to Parquet, stamped with the run time."""
    converted_df = read_batch_files(
        spark, _run_batch_conversion(spark, data_dir, run_time).output
    )
    return converted_df.select("file_name", *schemas.BATCH_FILE_ROW.names)


def batch_quarantine(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the lines quarantined during conversion, with file, line number and reason, for debugging gateways."""
    return (
        _run_batch_conversion(spark, data_dir, run_time)
        .quarantine.read()
        .drop("processed_at")
    )


def batch_files_to_gold(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Convert and stage the CSV batch files, then aggregate them into flagged hourly statistics."""
    work_dir = create_scratch_folder(spark, "batch-gold")
    hourly_table = Table(spark, work_dir / "hourly")
    converted_df = read_batch_files(
        spark, _run_batch_conversion(spark, data_dir, run_time).output
    )
    rebuild_hourly_gold(converted_df, Table(spark, work_dir / "staging"), hourly_table)
    return hourly_table.read()


def batch_files_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert, upload and archive each day's CSV batch files at midnight, and report the status of each file."""
    work_dir = create_scratch_folder(spark, "batch-lake")
    landing = DropFolder(spark)
    deliveries_df = read_table(spark, data_dir, "batch_files").withColumn(
        "day", date_of("arrived_at")
    )
    deliveries_table = Table(
        spark, work_dir / "deliveries", partition_by=["day"]
    ).replace(deliveries_df)
    conversion_job = CsvToParquetJob(spark, landing.folder, work_dir / "conversion")
    ingestion_job = lake.LakeIngestionJob(spark, landing.folder, work_dir / "site")
    for day in deliveries_table.partitions():
        midnight = datetime.fromisoformat(day) + DAY
        landing.deliver_text(get_latest_deliveries(deliveries_table.read([day])))
        conversion_job.run(midnight, release=landing.discard)
        ingestion_job.run(midnight, NO_WAIT_POLLING)
    return (
        conversion_job.report()
        .join(ingestion_job.holdings(), "file_name", "left")
        .fillna(0)
    )


def file_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly statistics from each batch file's oldest version, then restate them for the corrected files."""
    wide_df = read_table(spark, data_dir, "wide_readings")
    job = RestatementJob(spark, create_scratch_folder(spark, "restatement"))
    for load_index, select_versions in enumerate(
        (silver.oldest_versions, silver.replacements)
    ):
        job.load(select_versions(wide_df), Step("load", load_index))
    return job.report()


def staging_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Move old loads from staging to a cold table, except for rows that the history snapshot still needs."""
    work_dir = create_scratch_folder(spark, "retention")
    staging_table = Table(spark, work_dir / "staging").replace(
        read_table(spark, data_dir, "staged_readings")
    )
    return StagingRetention(staging_table, work_dir).run(cutoff).tiers(cutoff)


def stage_bulk_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the staged CSV files into an empty staging table, each file atomically and at most once."""
    loader = StageLoader(
        spark,
        _create_stage_folder(spark, data_dir),
        create_scratch_folder(spark, "staging"),
    )
    return loader.run(run_time).staging.read().drop("load_timestamp")


def stage_load_report(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the staged CSV files and report each file's load status with its row count or first error."""
    return (
        StageLoader(
            spark,
            _create_stage_folder(spark, data_dir),
            create_scratch_folder(spark, "staging"),
        )
        .run(run_time)
        .report()
    )


def stage_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged CSV files without loading them and return each invalid line with its location and reason."""
    return validate_stage(spark, _create_stage_folder(spark, data_dir))


def file_intake_archive(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = INTAKE_RUN_TIMES
) -> DataFrame:
    """Run file ingestion at the given times as the batch files arrive, and report the outcome per file name."""
    pending_df = read_table(spark, data_dir, "batch_files")
    landing = DropFolder(spark)
    work_dir = create_scratch_folder(spark, "intake")
    ingestion_job = FileIngestionJob(
        spark, landing.folder, work_dir / "archive", work_dir
    )
    for run_time in sorted(run_times):
        has_arrived = col("arrived_at") < timestamp_literal(run_time)
        landing.deliver_text(get_latest_deliveries(pending_df.filter(has_arrived)))
        ingestion_job.run(run_time, NO_WAIT_POLLING)
        pending_df = pending_df.filter(~has_arrived)
    landing.deliver_text(get_latest_deliveries(pending_df))
    return ingestion_job.report()


def lake_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload each Parquet batch file's oldest version to both zones, then any replacement, and list each zone's files."""
    wide_df = read_table(spark, data_dir, "wide_readings")
    lake_dir = create_scratch_folder(spark, "lake")
    for select_versions in (silver.oldest_versions, silver.replacements):
        landing = DropFolder(spark).deliver_parquet(select_versions(wide_df))
        lake.upload(spark, landing.folder, [lake_dir / zone for zone in lake.ZONES])
    zone_summaries = (
        lake.summarize_zone_files(read_batch_files(spark, lake_dir / zone)).select(
            lit(zone).alias("zone"), "*"
        )
        for zone in lake.ZONES
    )
    return reduce(DataFrame.union, zone_summaries)


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small batch files into a table with few files per day, and summarize each date partition."""
    return lake.summarize_date_partitions(
        lake.compact(
            spark,
            _create_parquet_batch_folder(spark, data_dir),
            create_scratch_folder(spark, "compacted"),
        )
    )

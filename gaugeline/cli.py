"""Command line: run a named query, one of the batch jobs or a streaming job."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from gaugeline import schemas
from gaugeline.functions.times import utc_now
from gaugeline.jobs.conversion import CsvToParquetJob
from gaugeline.jobs.history import HistoryTable
from gaugeline.jobs.intake import archive_files
from gaugeline.jobs.retention import StagingRetention
from gaugeline.jobs.scheduled import ScheduledPipeline
from gaugeline.plans import discover_queries
from gaugeline.session import build_session
from gaugeline.sources.topic import (
    DEFAULT_TOPIC,
    Replay,
    read_kafka_stream,
    read_recorded_stream,
)
from gaugeline.storage.folders import Folder, escape_glob
from gaugeline.storage.ledger import PollingPolicy
from gaugeline.storage.table import Table, find_tables
from gaugeline.streaming.activity import ArrivalMonitorJob, SessionizationJob
from gaugeline.streaming.alerts import HealthChangeAlertJob, HeatVibrationAlertJob
from gaugeline.streaming.archive import RECORDS_PER_FILE, Archive
from gaugeline.streaming.current_state import (
    LatestStateJob,
    LiveFeedJob,
    MasterMergeJob,
)
from gaugeline.streaming.job import StreamJob
from gaugeline.streaming.landing import LandingJob, LandingToGoldJob
from gaugeline.streaming.readings import SilverDedupJob, HourlyFactsJob

# Maps each streaming job name to its class and the CLI options passed to its constructor.
STREAM_JOBS = {
    "landing": (LandingJob, ["topic"]),
    "landing-to-gold": (LandingToGoldJob, ["topic"]),
    "archive": (Archive, ["topic", "records_per_file", "compression"]),
    "master": (MasterMergeJob, []),
    "latest-state": (LatestStateJob, []),
    "live-feed": (LiveFeedJob, []),
    "distinct-silver": (SilverDedupJob, []),
    "hourly-facts": (HourlyFactsJob, []),
    "health-changes": (HealthChangeAlertJob, []),
    "heat-vibration": (HeatVibrationAlertJob, []),
    "sessions": (SessionizationJob, []),
    "arrivals": (ArrivalMonitorJob, ["first", "last"]),
}


def create_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    job_class, option_names = STREAM_JOBS[args.job]
    if missing := [f"--{name}" for name in option_names if getattr(args, name) is None]:
        raise SystemExit(f"The {args.job} job needs {' and '.join(missing)}")
    return job_class(
        spark, args.home, **{name: getattr(args, name) for name in option_names}
    )


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def run_conversion(spark: SparkSession, args: argparse.Namespace) -> None:
    job = CsvToParquetJob(spark, args.landing, args.home, args.output)
    archive_dir = Folder.at(
        spark, args.archive or Folder.at(spark, args.home) / "archive"
    )
    job.run(args.at, release=partial(archive_files, job.landing, archive=archive_dir))


def run_schedule(spark: SparkSession, args: argparse.Namespace) -> None:
    pipeline = ScheduledPipeline(
        spark,
        args.landing,
        args.stage,
        LandingJob(spark, args.stream_home).records,
        args.home,
    )
    did_run = pipeline.run(args.at, PollingPolicy(timeout=timedelta(seconds=args.wait)))
    print(
        "The run is complete."
        if did_run
        else "No batch file arrived; nothing was changed."
    )


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = create_stream_job(spark, args)
    messages = (
        read_kafka_stream(spark, args.kafka, args.topic)
        if args.kafka
        else read_recorded_stream(spark, args.recording)
    )
    if not args.once:
        job.follow(messages, timedelta(seconds=args.every))
    elif job.needs_sending_order and args.recording:
        recorded_df = spark.read.schema(schemas.MESSAGE).parquet(
            escape_glob(args.recording), recursiveFileLookup=True
        )
        job.replay(Replay.in_sending_order(recorded_df))
    else:
        job.catch_up(messages)


def run_retention(spark: SparkSession, args: argparse.Namespace) -> None:
    staging_dir = Folder.at(spark, args.home) / "staging"
    StagingRetention(
        Table(spark, staging_dir / "readings", schemas.STAGED_READING), staging_dir
    ).run(args.before)


def run_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    home = Folder.at(spark, args.home)
    HistoryTable(spark, home / "history").repair(
        Table(spark, home / "history_quarantine"), utc_now()
    )


def run_compaction(spark: SparkSession, args: argparse.Namespace) -> None:
    create_stream_job(spark, args).compact()


def list_retired(spark: SparkSession, args: argparse.Namespace) -> None:
    for table in find_tables(spark, args.home):
        for uri in table.retired_uris():
            print(uri)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gaugeline", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the named queries")

    query_parser = subparsers.add_parser(
        "query", help="run a named query over a folder of input tables"
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    query_parser.set_defaults(action=run_query)

    home_options = argparse.ArgumentParser(add_help=False)
    home_options.add_argument(
        "--home",
        required=True,
        help="shared folder in which the job keeps its tables and progress",
    )
    batch_options = argparse.ArgumentParser(add_help=False, parents=[home_options])
    batch_options.add_argument(
        "--landing", required=True, help="folder in which batch files arrive"
    )
    now = utc_now()
    batch_options.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=now,
        help="time of the run (default: now, in UTC)",
    )

    convert_parser = subparsers.add_parser(
        "convert",
        parents=[batch_options],
        help="convert new CSV batch files to Parquet",
    )
    convert_parser.add_argument(
        "--archive",
        help="where converted CSV files are moved (default: archive under --home)",
    )
    convert_parser.add_argument(
        "--output", help="where the Parquet files go (default: the landing folder)"
    )
    convert_parser.set_defaults(action=run_conversion)

    run_parser = subparsers.add_parser(
        "run", parents=[batch_options], help="do one scheduled run"
    )
    run_parser.add_argument(
        "--stage", required=True, help="folder of CSV files to load into staging"
    )
    run_parser.add_argument(
        "--stream-home", required=True, help="home of the landing stream"
    )
    run_parser.add_argument(
        "--wait",
        type=float,
        default=600,
        help="seconds to wait for a batch file (default: 600)",
    )
    run_parser.set_defaults(action=run_schedule)

    retain_parser = subparsers.add_parser(
        "retain",
        parents=[home_options],
        help="move old loads from staging to its cold table",
    )
    retain_parser.add_argument(
        "--before",
        type=datetime.fromisoformat,
        required=True,
        help="loads before this time are old",
    )
    retain_parser.set_defaults(action=run_retention)
    repair_parser = subparsers.add_parser(
        "repair-history",
        parents=[home_options],
        help="mend overlapping versions of the history",
    )
    repair_parser.set_defaults(action=run_repair)

    job_options = argparse.ArgumentParser(add_help=False, parents=[home_options])
    job_options.add_argument("job", choices=STREAM_JOBS)
    job_options.add_argument("--topic", default=DEFAULT_TOPIC)
    job_options.add_argument(
        "--records-per-file",
        type=int,
        default=RECORDS_PER_FILE,
        help="archive: lines per JSON file",
    )
    job_options.add_argument(
        "--compression", default="none", help="archive: codec of the JSON files"
    )
    job_options.add_argument(
        "--first", type=datetime.fromisoformat, help="arrivals: time of the first check"
    )
    job_options.add_argument(
        "--last", type=datetime.fromisoformat, help="arrivals: time of the last check"
    )

    stream_parser = subparsers.add_parser(
        "stream", parents=[job_options], help="run a streaming job"
    )
    source_group = stream_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--kafka", metavar="SERVERS")
    source_group.add_argument(
        "--recording", metavar="PATH", help="Parquet file or folder of messages"
    )
    stream_parser.add_argument(
        "--every",
        type=float,
        default=30,
        help="seconds between micro-batches (default: 30)",
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="stop when the waiting messages are used up"
    )
    stream_parser.set_defaults(action=run_stream)

    compact_parser = subparsers.add_parser(
        "compact",
        parents=[job_options],
        help="merge the small files of a stopped streaming job",
    )
    compact_parser.set_defaults(action=run_compaction)
    retired_parser = subparsers.add_parser(
        "retired",
        parents=[home_options],
        help="list the folders that no table needs any more",
    )
    retired_parser.set_defaults(action=list_retired)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:26}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaugeline").setLevel(logging.INFO)
    args.action(spark or build_session(f"gaugeline {args.command}", args.local), args)

"""Queries that run the streaming jobs until a data directory's recorded topic is fully consumed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.times import DAY
from gaugeline.plans.periods import PERIOD_START, RUN_TIME
from gaugeline.sources.tables import read_table, get_table_path
from gaugeline.sources.topic import Replay, read_recorded_stream
from gaugeline.storage.scratch import create_scratch_folder
from gaugeline.streaming.activity import ArrivalMonitorJob, SessionizationJob
from gaugeline.streaming.alerts import HealthChangeAlertJob, HeatVibrationAlertJob
from gaugeline.streaming.current_state import (
    LatestStateJob,
    LiveFeedJob,
    MasterMergeJob,
)
from gaugeline.streaming.job import StreamJob
from gaugeline.streaming.landing import LandingJob, LandingToGoldJob
from gaugeline.streaming.readings import SilverDedupJob, HourlyFactsJob


def _replay_and_read(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(
        read_recorded_stream(job.spark, get_table_path(data_dir, "sensor_messages"))
    ).read()


def stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each message once to an append-only landing table with semi-structured metadata and content."""
    return _replay_and_read(
        LandingJob(spark, create_scratch_folder(spark, "landing")), data_dir
    )


def stream_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the landing and silver layers into the gold summary per sensor and metric."""
    return _replay_and_read(
        LandingToGoldJob(spark, create_scratch_folder(spark, "landing-to-gold")),
        data_dir,
    )


def stream_master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table from the topic in daily micro-batches, using a single global high-water mark."""
    replay = Replay.by_day(read_table(spark, data_dir, "sensor_messages"))
    return (
        MasterMergeJob(spark, create_scratch_folder(spark, "master"))
        .replay(replay)
        .read()
    )


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest value per sensor and metric, regardless of how late readings arrive."""
    return _replay_and_read(
        LatestStateJob(spark, create_scratch_folder(spark, "latest-state")), data_dir
    )


def stream_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the 200 latest readings for the live dashboard, so that a refresh reads only those rows."""
    return _replay_and_read(
        LiveFeedJob(spark, create_scratch_folder(spark, "live-feed")), data_dir
    )


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly facts per sensor, separating out late readings sent more than an hour after their window."""
    return _replay_and_read(
        HourlyFactsJob(spark, create_scratch_folder(spark, "hourly-facts"), period=DAY),
        data_dir,
    )


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated readings to silver, dropping redeliveries and resends."""
    return _replay_and_read(
        SilverDedupJob(spark, create_scratch_folder(spark, "distinct-silver")), data_dir
    )


def stream_health_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a series' health flag changes, including recoveries."""
    replay = Replay.in_sending_order(read_table(spark, data_dir, "sensor_messages"))
    return (
        HealthChangeAlertJob(spark, create_scratch_folder(spark, "health-changes"))
        .replay(replay)
        .read()
    )


def stream_heat_vibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a sensor overheats within five minutes of excess vibration."""
    return _replay_and_read(
        HeatVibrationAlertJob(spark, create_scratch_folder(spark, "heat-vibration")),
        data_dir,
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's messages into activity sessions."""
    return _replay_and_read(
        SessionizationJob(spark, create_scratch_folder(spark, "sessions")), data_dir
    )


def stream_arrival_windows(
    spark: SparkSession,
    data_dir: str,
    start_time: datetime = PERIOD_START,
    end_time: datetime = RUN_TIME,
) -> DataFrame:
    """Count messages per partition in one-hour windows sliding every 30 minutes, and flag idle partitions."""
    monitor = ArrivalMonitorJob(
        spark,
        create_scratch_folder(spark, "arrivals"),
        start_time,
        end_time,
        clock=lambda: datetime.max,
    )
    return _replay_and_read(monitor, data_dir)

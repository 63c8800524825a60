"""Time-series analytics over the staged readings in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import alarms, outliers, segmentation, series, smoothing
from gaugeline.plans.periods import RUN_TIME
from gaugeline.sources.tables import read_table


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive critical readings into episodes with their start, end, peak and clear time."""
    return alarms.alarm_episodes(read_table(spark, data_dir, "staged_readings"))


def alarm_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alarm frequency and recovery time per series, for maintenance planning."""
    return alarms.alarm_reliability(alarm_episodes(spark, data_dir))


def alarm_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of sensors with co-occurring alarms, which suggest a shared machine or root cause."""
    return alarms.find_alarm_groups(read_table(spark, data_dir, "staged_readings"))


def health_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' daily time in the healthy, warning and critical states, with a time-weighted mean."""
    return series.health_durations(read_table(spark, data_dir, "staged_readings"))


def reporting_gaps(
    spark: SparkSession, data_dir: str, check_time: datetime = RUN_TIME
) -> DataFrame:
    """Find reporting gaps longer than an hour, including those still open at the check time."""
    return series.reporting_gaps(
        read_table(spark, data_dir, "staged_readings"), check_time
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a series repeatedly reports exactly the same value."""
    return series.find_constant_runs(read_table(spark, data_dir, "staged_readings"))


def resampled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to five-minute intervals, forward-filling and interpolating across short gaps only."""
    return series.resample(read_table(spark, data_dir, "staged_readings"))


def aligned_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each temperature reading to the same sensor's most recent vibration and pressure."""
    return series.align_metrics(read_table(spark, data_dir, "staged_readings"))


def trend_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to each hour's first, last, minimum and maximum points, preserving spikes in trend charts."""
    return series.downsample(read_table(spark, data_dir, "staged_readings"))


def smoothed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially smoothed trend per series, with a health flag that isolated spikes rarely trigger."""
    return smoothing.smoothed_trend(read_table(spark, data_dir, "staged_readings"))


def rolling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are outliers relative to the preceding hour of their series."""
    return outliers.find_rolling_outliers(
        read_table(spark, data_dir, "staged_readings")
    )


def control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control limits per series by iteratively removing outliers."""
    return outliers.control_limits(read_table(spark, data_dir, "staged_readings"))


def level_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series at its change points, where the level shifts persistently."""
    return segmentation.level_segments(read_table(spark, data_dir, "staged_readings"))

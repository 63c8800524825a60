"""Data quality tests, reconciliations and audits for a data directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.times import HOUR
from gaugeline.jobs import checks
from gaugeline.operators import audits, bronze, quality, repair
from gaugeline.plans.inputs import read_silver, read_typed
from gaugeline.plans.periods import RUN_TIME
from gaugeline.sources.tables import read_table
from gaugeline.storage.scratch import create_scratch_folder
from gaugeline.storage.table import Table


def silver_quality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of each not-null and accepted-values test on the silver readings."""
    return checks.check_data_quality(
        read_silver(spark, data_dir), quality.get_silver_checks()
    )


def staging_quality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows with a missing field, a faulty probe value or a timestamp later than their load time."""
    return checks.check_data_quality(
        read_table(spark, data_dir, "staged_readings"), quality.get_staging_checks()
    )


def count_reconciliation(
    spark: SparkSession,
    data_dir: str,
    source: str = "staged_readings",
    target: str = "sensor_master",
) -> DataFrame:
    """Compare the row counts of two tables, and warn if they differ."""
    return checks.check_row_counts(
        read_table(spark, data_dir, source), read_table(spark, data_dir, target)
    )


def stream_arrival_check(
    spark: SparkSession,
    data_dir: str,
    check_times: Sequence[datetime] = (RUN_TIME, RUN_TIME + HOUR),
) -> DataFrame:
    """Check freshness by counting the records in the hour before each check time, and warn if there are none."""
    return checks.check_freshness(
        read_table(spark, data_dir, "sensor_messages"), check_times
    )


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings in staging and report whether their values conflict."""
    return quality.find_duplicate_readings(
        read_table(spark, data_dir, "staged_readings")
    )


def master_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging against the master table for each sensor."""
    staged_df = read_table(spark, data_dir, "staged_readings")
    return quality.reconcile_master(
        staged_df, read_table(spark, data_dir, "sensor_master")
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that fail parsing, with the rejection reason, for repair and replay."""
    rejected_df = bronze.quarantine(read_table(spark, data_dir, "sensor_messages"))
    return (
        Table(spark, create_scratch_folder(spark, "quarantine"))
        .replace(rejected_df)
        .read()
    )


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover repairable readings from quarantine, such as those with a decimal comma or an unset device clock."""
    return repair.repair_readings(message_quarantine(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields by type, frequency and first occurrence to detect schema drift."""
    return audits.profile_payload_fields(read_table(spark, data_dir, "sensor_messages"))


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and redelivered messages per topic partition."""
    return audits.audit_offsets(read_table(spark, data_dir, "sensor_messages"))


def late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late readings dropped by the master table's high-water mark in each half-hourly run."""
    return audits.late_reading_audit(read_typed(spark, data_dir))


def status_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the device-reported status and the flag computed from the reading's value."""
    return audits.audit_status_agreement(read_typed(spark, data_dir))


def device_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensor clock skew and resets. A clock that runs ahead causes the master merge to drop readings."""
    return audits.audit_device_clocks(read_typed(spark, data_dir))


def metric_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every spelling of each metric name, to diagnose accepted-values test failures."""
    return audits.audit_metric_names(read_typed(spark, data_dir))

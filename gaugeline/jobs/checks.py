"""Run data quality checks and log the results. Failed checks log a warning and never fail the job."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from gaugeline.operators import quality

log = logging.getLogger(__name__)


def _log_report(report_df: DataFrame, passed_col: str, message: str) -> DataFrame:
    """Log a report with one row per check, and return it rebuilt from the collected rows to avoid recomputation."""
    arrow_table = report_df.toArrow()
    for row in arrow_table.to_pylist():
        log.log(logging.INFO if row[passed_col] else logging.WARNING, message, row)
    return report_df.sparkSession.createDataFrame(arrow_table, report_df.schema)


def check_data_quality(df: DataFrame, checks: Sequence[quality.Check]) -> DataFrame:
    message = "%(check_name)s: %(failures)d of %(rows_checked)d rows fail"
    return _log_report(quality.run_checks(df, checks), "passed", message)


def check_row_counts(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    message = "Row counts differ by %(difference)d: %(source_count)d in the source, %(target_count)d in the target"
    return _log_report(
        quality.reconcile_counts(source_df, target_df), "consistent", message
    )


def check_freshness(messages: DataFrame, check_times: Sequence[datetime]) -> DataFrame:
    message = "%(recent_records)d stream records arrived since an hour before %(as_of)s"
    return _log_report(
        quality.count_recent_arrivals(messages, check_times), "healthy", message
    )

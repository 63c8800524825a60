"""Business rules for individual readings: value validation, metric name normalization and health flags."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    regexp_replace,
    substring_index,
    upper,
    when,
)

from gaugeline.functions.times import as_column

# Alarm thresholds. A value must be strictly greater than a threshold to breach it.
CRITICAL_THRESHOLD = 90
WARNING_THRESHOLD = 75
TEMPERATURE_THRESHOLD = 80
VIBRATION_THRESHOLD = 5

# Sentinel values sent by faulty sensors. Valid readings lie strictly between the two.
SENSOR_FAULT_VALUES = (-999, 9999)
# Normalized metric names that the silver layer expects.
ACCEPTED_METRICS = ("TEMPERATURE", "PRESSURE", "VIBRATION", "POWER CONSUMPTION")
# Status values that devices report with each reading.
DEVICE_STATUSES = ("OK", "WARNING", "CRITICAL")
# Matches the unit in a metric name, from the first " (" on a line through the last ")" on that line.
UNIT_PATTERN = r" \([^\n]*\)"


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null. Unlike `dropna`, this is pushed down to the scan and keeps NaN."""
    return reduce(and_, map(isnotnull, columns))


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return (as_column(value) > float("-inf")) & (as_column(value) < float("inf"))


def all_finite(*columns: str) -> Column:
    return reduce(and_, map(is_finite, columns))


def finite_or_null(value: Column | str) -> Column:
    return when(is_finite(value), as_column(value))


def clean_metric_name(name: Column | str = "metric_name") -> Column:
    """The name without its unit, in upper case: `Vibration (Hz)` becomes `VIBRATION`."""
    name = as_column(name)
    # Fast path: nearly every name is a single line ending in its unit, and a substring is far cheaper than the regex.
    ends_in_unit = name.endswith(")") & ~name.contains("\n")
    without_unit = when(ends_in_unit, substring_index(name, " (", 1)).otherwise(
        regexp_replace(name, UNIT_PATTERN, "")
    )
    return upper(without_unit)


def health_flag_sql(value: str) -> str:
    """Return SQL for a value's health flag, regardless of metric. NaN maps to CRITICAL and null to HEALTHY."""
    return (
        f"CASE WHEN {value} > {CRITICAL_THRESHOLD} THEN 'CRITICAL'"
        f" WHEN {value} > {WARNING_THRESHOLD} THEN 'WARNING' ELSE 'HEALTHY' END"
    )


def health_flag(value: str = "metric_value") -> Column:
    return expr(health_flag_sql(value))


def maintenance_flag(
    peak_col: str, temperature: str = "TEMPERATURE", vibration: str = "VIBRATION"
) -> Column:
    """Flag a peak value against its metric's threshold. `temperature` and `vibration` are the metric names to match."""
    metric_name = col("metric_name")
    return (
        when(
            (metric_name == temperature) & (col(peak_col) > TEMPERATURE_THRESHOLD),
            "CRITICAL",
        )
        .when(
            (metric_name == vibration) & (col(peak_col) > VIBRATION_THRESHOLD),
            "MAINTENANCE_REQUIRED",
        )
        .otherwise("NORMAL")
    )

"""Arithmetic on timezone-naive (`TIMESTAMP_NTZ`) timestamps.

Spark's `date_trunc`, `timestampdiff` and `unix_micros` convert through the session time zone, which shifts
timestamps that fall in a daylight saving time gap. These helpers are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    hour,
    lit,
    make_dt_interval,
    pmod,
    timestamp_add,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def date_of(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_day(timestamp: Column | str) -> Column:
    return date_of(timestamp).cast("timestamp_ntz")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its hour."""
    return truncate_to_day(timestamp) + make_dt_interval(hours=hour(timestamp))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return call_function("div", as_column(end) - as_column(start), lit(MICROSECOND))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional number of seconds from `start` to `end`."""
    return micros_between(start, end) / 1e6


def to_epoch_micros(timestamp: Column | str) -> Column:
    """Return microseconds since the Unix epoch, interpreting the timestamp as UTC."""
    return micros_between(timestamp_literal(EPOCH), timestamp)


def from_epoch_micros(micros: Column | str) -> Column:
    return timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide integers. The result is exact for negative values and values beyond double precision."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return -floor_div(-dividend, divisor)


def time_bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    return floor_div(to_epoch_micros(timestamp), timedelta_to_micros(width))

"""Sensor master table: the latest reading for each sensor."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last

from gaugeline.functions.times import timestamp_literal
from gaugeline.operators.joins import get_max_row_per_key, upsert
from gaugeline.schemas import MESSAGE_ID_COLUMNS


def get_latest_per_sensor(bronze: DataFrame) -> DataFrame:
    """Return the latest reading per sensor. Null timestamps count as latest; ties go to the later message."""
    timestamp = col("last_updated_at")
    value_cols = [
        name
        for name in bronze.columns
        if name not in ("sensor_id", *MESSAGE_ID_COLUMNS)
    ]
    return get_max_row_per_key(
        bronze,
        ["sensor_id"],
        [timestamp.isNull(), timestamp, *MESSAGE_ID_COLUMNS],
        value_cols,
    )


def get_high_water_mark(master: DataFrame) -> datetime | None:
    latest_row = (
        master.select("last_updated_at")
        .orderBy(desc_nulls_last("last_updated_at"))
        .first()
    )
    return latest_row[0] if latest_row else None


def merge(master: DataFrame, bronze: DataFrame) -> DataFrame:
    """Upsert the readings that are newer than the master's high-water mark.

    The mark is global, so a late-arriving reading is dropped even if it is the latest for its own sensor. If the
    master has no mark, no readings are filtered out. A null sensor ID never matches and is inserted.
    """
    watermark = get_high_water_mark(master)
    updates = (
        bronze
        if watermark is None
        else bronze.filter(col("last_updated_at") > timestamp_literal(watermark))
    )
    return upsert(
        master, get_latest_per_sensor(updates), ["sensor_id"], nulls_match=False
    )

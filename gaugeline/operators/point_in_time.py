"""Point-in-time queries over the sensor history.

The history's key is not enforced, so versions may overlap. When several are valid at once, the one with the latest
start takes precedence, with ties going to the greatest value.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from gaugeline.functions.folds import greatest, row_count
from gaugeline.functions.readings import health_flag
from gaugeline.functions.times import (
    DAY,
    EPOCH,
    ceil_div,
    from_epoch_micros,
    timedelta_to_micros,
    to_epoch_micros,
)
from gaugeline.operators.history import spans
from gaugeline.operators.joins import join_salted_lookup
from gaugeline.operators.ordered import OrderedGroups
from gaugeline.schemas import MESSAGE_ID_COLUMNS
from gaugeline.storage.scratch import materialize

# Maximum number of segments that one row is exploded into between two shuffles.
EXPANSION = 4096


def _get_nonempty_versions(history: DataFrame) -> DataFrame:
    """Return versions with a non-empty interval, with a `version` struct whose greatest value takes precedence."""
    version = struct(
        col("valid_from").alias("version_from"),
        col("metric_value").alias("version_value"),
    )
    nonempty = spans(history).filter(col("end") > col("start"))
    return nonempty.select("sensor_id", "start", "end", version.alias("version"))


def _select_winning_versions(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy("sensor_id", *keys).agg(F.max("version").alias("version"))


def count_daily_health_flags(
    history: DataFrame, first: datetime, last: datetime
) -> DataFrame:
    """Count the sensors per health flag at daily intervals from `first` through `last`."""
    origin = timedelta_to_micros(first - EPOCH)
    day_micros = timedelta_to_micros(DAY)
    clipped_end = least(col("end"), lit(timedelta_to_micros(last - EPOCH) + 1))
    clipped = _get_nonempty_versions(history).withColumns(
        {
            "first_day": F.greatest(
                ceil_div(col("start") - origin, day_micros), lit(0)
            ),
            "last_day": ceil_div(clipped_end - origin, day_micros) - 1,
        }
    )
    in_period = clipped.filter(col("first_day") <= col("last_day"))
    active = _select_winning_versions(
        in_period.withColumn("day", explode(sequence("first_day", "last_day"))), "day"
    )
    return active.groupBy(
        from_epoch_micros(col("day") * day_micros + origin).alias("as_of"),
        health_flag("version.version_value").alias("health_status"),
    ).agg(count("*").alias("sensor_count"))


def build_version_timeline(history: DataFrame) -> DataFrame:
    """Return each time `at` when a sensor's version starts or ends, with the `version` valid from then on.

    These boundaries divide a sensor's timeline into numbered segments. Joining every version to every segment it
    covers would be quadratic, so, as in a segment tree, each version maps only to the first and last aligned range of
    1, 2, 4, ... segments inside it. Each range is reduced to its highest-precedence version before being exploded.
    """
    versions = _select_winning_versions(_get_nonempty_versions(history), "start", "end")
    edges = _get_nonempty_versions(history).select(
        "sensor_id", explode(array("start", "end")).alias("at")
    )
    ordered = OrderedGroups.of(
        edges.groupBy("sensor_id", "at").count(),
        ["sensor_id"],
        ["at"],
        at_most=edges.count(),
    )
    boundaries = materialize(ordered.with_running(stretch=row_count()).rows)

    indexed_versions = versions
    for edge_col, index_col in (("start", "first"), ("end", "beyond")):
        lookup = boundaries.withColumnsRenamed({"at": edge_col, "stretch": index_col})
        indexed_versions = join_salted_lookup(
            indexed_versions, lookup, ["sensor_id", edge_col], "count"
        ).drop("count")
    start_idx = col("first")
    end_idx = col("beyond")
    width = col("width")
    segment = col("stretch")
    levels = sequence(lit(0), length(F.bin(end_idx - start_idx)) - 1)
    range_starts = array(
        start_idx + pmod(-start_idx, width), end_idx - pmod(end_idx, width) - width
    )
    ranges = (
        indexed_versions.withColumn("level", explode(levels))
        .withColumn("width", expr("shiftleft(1L, level)"))
        .withColumn("stretch", explode(array_distinct(range_starts)))
        .filter((segment >= start_idx) & (segment + width <= end_idx))
    )
    for step in (EXPANSION, 1):
        subrange_starts = explode(sequence(segment, segment + width - 1, lit(step)))
        ranges = _select_winning_versions(ranges, "stretch", "width").select(
            "sensor_id",
            "version",
            subrange_starts.alias("stretch"),
            least(width, lit(step)).alias("width"),
        )
    return boundaries.join(
        _select_winning_versions(ranges, "stretch"), ["sensor_id", "stretch"], "left"
    ).drop("stretch", "count")


def join_history_as_of(silver: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each distinct reading to the start and value of the version valid at its timestamp.

    Readings and the timeline are unioned into one ordered sequence per sensor and the last change is forward-filled,
    so no reading is compared with more than one version.
    """
    base_cols = ["sensor_id", "metric_value", "ingestion_timestamp"]
    readings = silver.select(*MESSAGE_ID_COLUMNS, *base_cols).withColumn(
        "at", to_epoch_micros("ingestion_timestamp")
    )
    changes = build_version_timeline(history).select("sensor_id", "at", "version.*")
    events = materialize(readings.unionByName(changes, allowMissingColumns=True))
    # Changes have a null message ID, so they sort before readings with the same timestamp.
    ordered = OrderedGroups.of(
        events, ["sensor_id"], ["at", *MESSAGE_ID_COLUMNS], drop_repeats=True
    )
    is_change = isnull("message_offset")
    version_cols = ["version_from", "version_value"]
    filled = ordered.with_running(
        last_change=greatest(when(is_change, struct("at", *version_cols)))
    ).rows
    return filled.filter(~is_change).select(
        *MESSAGE_ID_COLUMNS,
        *base_cols,
        *(f"last_change.{name}" for name in version_cols),
    )

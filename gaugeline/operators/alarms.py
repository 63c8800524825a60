"""Alarm events derived from critical readings: episodes per series and groups of sensors that alarm together."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when

from gaugeline.functions.folds import greatest
from gaugeline.functions.readings import CRITICAL_THRESHOLD, all_not_null, is_finite
from gaugeline.functions.times import seconds_between
from gaugeline.operators.coincidence import build_cooccurrence_edges
from gaugeline.operators.components import connected_components
from gaugeline.operators.joins import join_salted_lookup
from gaugeline.operators.series import (
    SERIES_KEYS,
    TIME,
    VALUE,
    build_lag_lead_columns,
    order_series_points,
)
from gaugeline.storage.scratch import materialize


def alarm_episodes(
    readings: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize consecutive critical points into alarm episodes.

    `cleared_at` is the time of the non-critical point that ends an episode, or null if none follows within `max_gap`.
    """
    time, value = col(TIME), col(VALUE)
    continues_episode = (col("previous_value") > CRITICAL_THRESHOLD) & (
        time - col("previous_time") <= max_gap
    )
    clears_next = (col("next_value") <= CRITICAL_THRESHOLD) & (
        col("next_time") - time <= max_gap
    )
    critical = order_series_points(
        readings, build_lag_lead_columns(previous=True, following=True)
    ).narrowed(value > CRITICAL_THRESHOLD)
    return (
        critical.with_running(
            started_at=greatest(when(continues_episode, None).otherwise(time))
        )
        .rows.groupBy(*SERIES_KEYS, "started_at")
        .agg(
            F.max(time).alias("ended_at"),
            count("*").alias("point_count"),
            F.max(value).alias("peak_value"),
            F.max(when(clears_next, col("next_time"))).alias("cleared_at"),
        )
    )


def alarm_reliability(episodes: DataFrame) -> DataFrame:
    """Compute the mean time between episode starts and the mean time to clear for each series with an alarm."""
    seconds_to_clear = seconds_between("started_at", "cleared_at")
    first_start = F.min("started_at")
    last_start = F.max("started_at")
    return episodes.groupBy(*SERIES_KEYS).agg(
        count("*").alias("episode_count"),
        count("cleared_at").alias("cleared_count"),
        try_divide(seconds_between(first_start, last_start), count("*") - 1).alias(
            "mean_seconds_between"
        ),
        avg(seconds_to_clear).alias("mean_seconds_to_clear"),
        F.max(seconds_to_clear).alias("max_seconds_to_clear"),
        last_start.alias("last_started_at"),
    )


def find_alarm_groups(readings: DataFrame) -> DataFrame:
    """Group sensors that are linked, directly or transitively, by sharing two or more critical timestamps."""
    critical = readings.filter(
        all_not_null("sensor_id", TIME)
        & (col(VALUE) > CRITICAL_THRESHOLD)
        & is_finite(VALUE)
    )
    alarms = critical.select(
        col("sensor_id").alias("sensor"), col(TIME).alias("moment")
    ).distinct()
    members = materialize(
        connected_components(build_cooccurrence_edges(materialize(alarms)))
    )
    group_sizes = members.groupBy("component").agg(count("*").alias("group_size"))
    members_with_size = join_salted_lookup(
        members, group_sizes, ["component"], "group_size"
    )
    return members_with_size.select(
        col("node").alias("sensor_id"), col("component").alias("group_id"), "group_size"
    )

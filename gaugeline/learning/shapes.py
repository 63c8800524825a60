"""Detect runs whose shape is anomalous across all sensors, regardless of their level.

A run is a sequence of points without a long gap. The shape of each sliding window within a run is its variogram: the
semivariance at lags one to four, normalized by the window's variance. This is invariant to level, amplitude and phase,
and distinguishes drifts, spikes, noise and oscillations. A metric's baseline is the mean and covariance of these
features over its windows, and novelty is the squared Mahalanobis distance from that baseline.
A run's novelty is the maximum over its windows, so a fault is detected even if it covers only part of a long run.
A flatline (constant window) has no variogram and is scored by rarity: if 1% of runs have one, at the 99th percentile.
"""

from datetime import timedelta
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    coalesce,
    col,
    count,
    covar_pop,
    least,
    lit,
    log,
    max_by,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gaugeline.functions.folds import greatest, row_count
from gaugeline.functions.readings import (
    TEMPERATURE_THRESHOLD,
    VIBRATION_THRESHOLD,
    all_not_null,
    clean_metric_name,
    finite_or_null,
)
from gaugeline.functions.times import HALF_HOUR
from gaugeline.operators.ordered import BoundedWindowColumns, OrderedGroups
from gaugeline.operators.series import SERIES_KEYS, TIME, VALUE, order_series_points
from gaugeline.storage.scratch import materialize

METRIC_THRESHOLDS = {
    "TEMPERATURE": TEMPERATURE_THRESHOLD,
    "VIBRATION": VIBRATION_THRESHOLD,
}
RUN_KEYS = (*SERIES_KEYS, "started_at")
LAG_COLUMNS = [f"back_{lag}" for lag in range(8)]
SHAPE_FEATURE_LAGS = {f"variation_{lag}": lag for lag in (1, 2, 3, 4)}
# Added before taking the logarithm, to avoid log(0) when values repeat exactly.
VARIATION_FLOOR = 0.1
# Added to each covariance eigenvalue, so that novelty stays finite along directions with zero variance.
RIDGE = 1e-3
# 99.9th percentile of the chi-squared distribution with four degrees of freedom.
INLIER_THRESHOLD = 18.47


class ShapeBaseline(NamedTuple):
    """Fitted means and covariance of one metric's shape features."""

    means: list[float]
    covariance: np.ndarray

    def distance(self) -> Column:
        eigenvalues, eigenvectors = np.linalg.eigh(self.covariance)
        deviations = [
            col(name) - mean for name, mean in zip(SHAPE_FEATURE_LAGS, self.means)
        ]
        whitening_matrix = (eigenvectors / np.sqrt(eigenvalues + RIDGE)).T.tolist()
        return sum(
            sum(weight * deviation for weight, deviation in zip(axis, deviations)) ** 2
            for axis in whitening_matrix
        )


def _build_lag_columns(window: WindowSpec) -> dict[str, Column]:
    lag_exprs = {name: F.lag(VALUE, lag) for lag, name in enumerate(LAG_COLUMNS)}
    lag_exprs |= {
        "previous_time": F.lag(TIME),
        "stretch_start": F.lag(TIME, len(LAG_COLUMNS) - 1),
    }
    return {name: column.over(window) for name, column in lag_exprs.items()}


def _mean_square(diffs: list[Column]) -> Column:
    return sum(diff * diff for diff in diffs) / len(diffs)


def extract_shape_features(
    readings_df: DataFrame, max_gap: timedelta = HALF_HOUR
) -> DataFrame:
    """Return each point with its run's start time and, if it ends a full window, `is_flat` and the shape features.

    The shape features are null for flat windows.
    """
    series = order_series_points(
        readings_df,
        BoundedWindowColumns(_build_lag_columns, before=len(LAG_COLUMNS) - 1),
    )
    is_same_run = col(TIME) - col("previous_time") <= max_gap
    sessionized_df = series.with_running(
        started_at=greatest(when(is_same_run, None).otherwise(col(TIME)))
    ).rows

    values = list(map(col, LAG_COLUMNS))
    is_flat = when(
        col("stretch_start") >= col("started_at"), least(*values) == F.greatest(*values)
    )

    def compute_log_semivariance(lag: int) -> Column:
        mean_squared_diff = _mean_square(
            [later - earlier for later, earlier in zip(values, values[lag:])]
        )
        return finite_or_null(
            log(try_divide(mean_squared_diff / 2, "variance") + VARIATION_FLOOR)
        )

    return (
        sessionized_df.withColumn("level", sum(values) / len(values))
        .withColumn(
            "variance",
            when(~is_flat, _mean_square([value - col("level") for value in values])),
        )
        .withColumns(
            {
                name: compute_log_semivariance(lag)
                for name, lag in SHAPE_FEATURE_LAGS.items()
            }
        )
        .select(
            *RUN_KEYS,
            TIME,
            VALUE,
            clean_metric_name().alias("metric"),
            is_flat.alias("is_flat"),
            *SHAPE_FEATURE_LAGS,
        )
    )


def _fit_baselines(features_df: DataFrame) -> dict[str, ShapeBaseline]:
    moment_exprs = array(*map(avg, SHAPE_FEATURE_LAGS)), array(
        *(covar_pop(*pair) for pair in product(SHAPE_FEATURE_LAGS, SHAPE_FEATURE_LAGS))
    )
    metric_stats = (
        features_df.filter(all_not_null(*SHAPE_FEATURE_LAGS))
        .groupBy("metric")
        .agg(*moment_exprs)
        .collect()
    )
    return {
        metric: ShapeBaseline(
            means, np.reshape(covariances, (len(SHAPE_FEATURE_LAGS), -1))
        )
        for metric, means, covariances in metric_stats
    }


def fit(features_df: DataFrame) -> dict[str, ShapeBaseline]:
    """Fit a shape baseline per metric, then refit without outliers so that faults are not masked."""
    return _fit_baselines(
        features_df.filter(novelty(_fit_baselines(features_df)) <= INLIER_THRESHOLD)
    )


def novelty(model: dict[str, ShapeBaseline]) -> Column:
    """Return a row's novelty score against its metric's baseline, or null if it has no shape features."""
    scores = (
        when(col("metric") == metric, baseline.distance())
        for metric, baseline in model.items()
    )
    return coalesce(*scores, lit(None).cast("double"))


def compute_flatline_novelty(scored_df: DataFrame) -> dict[str, float]:
    """Return each metric's run `novelty` at quantile 1 - p, where p is the fraction of runs containing a flatline."""
    runs_df = scored_df.groupBy("metric", *RUN_KEYS).agg(
        F.max("is_flat").alias("has_flat"), F.max("novelty").alias("novelty")
    )
    quantiles = np.linspace(0, 1, 1001)
    agg_exprs = avg(col("has_flat").cast("int")), percentile_approx(
        "novelty", quantiles.tolist()
    )
    metric_stats = runs_df.groupBy("metric").agg(*agg_exprs).collect()
    return {
        metric: np.interp(1 - flat_rate, quantiles, scores)
        for metric, flat_rate, scores in metric_stats
        if flat_rate and scores
    }


def _lookup_by_metric(values_by_metric: dict[str, float]) -> Column:
    branches = (
        when(col("metric") == metric, float(value))
        for metric, value in values_by_metric.items()
    )
    return coalesce(*branches, lit(None).cast("double"))


def score_shape_anomalies(readings_df: DataFrame) -> DataFrame:
    """Rank the temperature and vibration runs that have at least one full window by descending novelty.

    `novel_at` is the end time of the highest-scoring window. `within_limits` flags runs that stay at or below their
    metric's threshold and so would not have raised an alarm.
    """
    features_df = materialize(
        extract_shape_features(
            readings_df.filter(clean_metric_name().isin(*METRIC_THRESHOLDS))
        )
    )
    scored_df = features_df.withColumn("novelty", novelty(fit(features_df)))
    flatline_novelty = zeroifnull(
        _lookup_by_metric(compute_flatline_novelty(scored_df))
    )
    runs_df = (
        scored_df.withColumn(
            "novelty", when(col("is_flat"), flatline_novelty).otherwise(col("novelty"))
        )
        .groupBy(*RUN_KEYS)
        .agg(
            F.max(TIME).alias("ended_at"),
            count("*").alias("point_count"),
            F.max(VALUE).alias("peak_value"),
            bool_and(col(VALUE) <= _lookup_by_metric(METRIC_THRESHOLDS)).alias(
                "within_limits"
            ),
            zeroifnull(F.max("novelty")).alias("novelty"),
            max_by(TIME, struct("novelty", TIME)).alias("novel_at"),
        )
        .filter(col("point_count") >= len(LAG_COLUMNS))
    )
    with_sort_key_df = materialize(runs_df).withColumn("familiarity", -col("novelty"))
    ranked_df = (
        OrderedGroups.of(with_sort_key_df, [], ["familiarity", *RUN_KEYS])
        .with_running(novelty_rank=row_count())
        .rows
    )
    return ranked_df.select("novelty_rank", *runs_df.columns)

"""Linear models of the relationships between measures and of their trends over time.

All models are fitted from moments that Spark aggregates in one pass; only a 3-by-3 matrix is collected to the driver.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    regr_slope,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gaugeline.functions.readings import CRITICAL_THRESHOLD, all_finite, finite_or_null
from gaugeline.functions.times import DAY, seconds_between, timestamp_literal
from gaugeline.operators.joins import join_salted_lookup
from gaugeline.operators.series import SERIES_KEYS, TIME, VALUE, points
from gaugeline.schemas import MEASURE_COLUMNS
from gaugeline.storage.scratch import materialize

# 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27
# A correlation matrix with a smaller eigenvalue is numerically singular.
MIN_EIGENVALUE = 1e-12
# Minimum upward slope per day that counts as drift.
MIN_DRIFT = 0.001


def _is_non_constant(column: Column | str) -> Column:
    """Return an aggregate that is true if the column varies. Unlike a variance check, it has no rounding error."""
    return F.min(column) < F.max(column)


def filter_complete_rows(wide_df: DataFrame) -> DataFrame:
    """Keep the wide rows with a non-null sensor ID and three finite measures."""
    return wide_df.filter(col("sensor_id").isNotNull() & all_finite(*MEASURE_COLUMNS))


def compute_metric_correlations(wide_df: DataFrame, min_rows: int = 3) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures per sensor, over the rows where both are finite."""

    def aggregate_pair(col_names: Sequence[str]) -> Column:
        x, y = (when(all_finite(*col_names), col(name)) for name in col_names)
        correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        return struct(
            lit("_".join(col_names)).alias("pair"),
            count(x).alias("row_count"),
            when(_is_non_constant(x) & _is_non_constant(y), correlation).alias(
                "correlation"
            ),
        )

    by_sensor = wide_df.filter(col("sensor_id").isNotNull()).groupBy("sensor_id")
    pairs_df = by_sensor.agg(
        array(*map(aggregate_pair, combinations(MEASURE_COLUMNS, 2))).alias("pairs")
    )
    return pairs_df.select("sensor_id", inline("pairs")).filter(
        col("row_count") >= min_rows
    )


def drift_to_limit(
    readings_df: DataFrame, since: datetime, now: datetime, min_points: int = 10
) -> DataFrame:
    """Fit a linear trend to each series' recent points and estimate the days until it crosses the critical threshold."""
    recent_df = points(readings_df).filter(
        (col(TIME) >= timestamp_literal(since)) & (col(TIME) < timestamp_literal(now))
    )
    fitted_slope = when(_is_non_constant(VALUE), regr_slope(VALUE, "day")).otherwise(
        0.0
    )
    mean = when(_is_non_constant(VALUE), avg(VALUE)).otherwise(F.min(VALUE))
    trends_df = (
        recent_df.withColumn(
            "day", seconds_between(timestamp_literal(now), TIME) / DAY.total_seconds()
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("point_count"),
            fitted_slope.alias("slope_per_day"),
            (mean - fitted_slope * avg("day")).alias("level_now"),
        )
    )
    slope = col("slope_per_day")
    level = col("level_now")
    days_to_critical = when(level > CRITICAL_THRESHOLD, 0.0).when(
        slope > MIN_DRIFT, (CRITICAL_THRESHOLD - level) / slope
    )
    return trends_df.filter(col("point_count") >= min_points).withColumn(
        "days_to_critical", days_to_critical
    )


def compute_sensor_moments(wide_df: DataFrame) -> DataFrame:
    """Compute each sensor's total row count (`rows`) and the count, means and covariances of its `complete` rows."""
    measure_cols = {
        name: when(all_finite(*MEASURE_COLUMNS), col(name)) for name in MEASURE_COLUMNS
    }
    covariances = (
        when(
            _is_non_constant(measure_cols[a]) & _is_non_constant(measure_cols[b]),
            covar_pop(measure_cols[a], measure_cols[b]),
        ).alias(f"{a}_by_{b}")
        for a, b in combinations_with_replacement(MEASURE_COLUMNS, 2)
    )
    return wide_df.groupBy("sensor_id").agg(
        count("*").alias("rows"),
        count_if(all_finite(*MEASURE_COLUMNS)).alias("complete"),
        *(avg(measure_cols[name]).alias(f"avg_{name}") for name in MEASURE_COLUMNS),
        *covariances,
    )


def compute_pooled_covariance(moments_df: DataFrame) -> np.ndarray:
    """Compute the within-sensor covariance matrix of the measures, pooled over all complete rows."""
    pooled_exprs = (
        zeroifnull(
            try_divide(F.sum(col("complete") * col(f"{a}_by_{b}")), F.sum("complete"))
        )
        for a, b in combinations_with_replacement(MEASURE_COLUMNS, 2)
    )
    upper_triangle = np.zeros((len(MEASURE_COLUMNS), len(MEASURE_COLUMNS)))
    upper_triangle[np.triu_indices_from(upper_triangle)] = moments_df.agg(
        *pooled_exprs
    ).first()
    return upper_triangle + np.triu(upper_triangle, 1).T


def _invert_covariance(covariance: np.ndarray) -> np.ndarray | None:
    """Return the precision matrix, or None if the covariance is singular.

    Singularity is tested on the correlation matrix, so the measures' units do not matter.
    """
    scale = np.outer(np.sqrt(covariance.diagonal()), np.sqrt(covariance.diagonal()))
    if not (np.isfinite(covariance).all() and scale.all()):
        return None
    correlation = covariance / scale
    return (
        np.linalg.inv(correlation) / scale
        if np.linalg.eigvalsh(correlation)[0] > MIN_EIGENVALUE
        else None
    )


def _weighted_residuals(weights: Sequence[float], col_names: Sequence[str]) -> Column:
    return sum(
        float(weight) * (col(name) - col(f"avg_{name}"))
        for weight, name in zip(weights, col_names)
    )


def score_multivariate_anomalies(
    wide_df: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each distinct complete row by its squared Mahalanobis distance from its own sensor's means."""
    complete_df = (
        filter_complete_rows(wide_df)
        .select("sensor_id", "reading_time", *MEASURE_COLUMNS)
        .distinct()
    )
    moments_df = materialize(compute_sensor_moments(complete_df))
    precision = _invert_covariance(compute_pooled_covariance(moments_df))
    score = lit(None).cast("double")
    if precision is not None:
        score = sum(
            _weighted_residuals(axis, MEASURE_COLUMNS) ** 2
            for axis in np.linalg.cholesky(precision).T
        )
    with_means_df = join_salted_lookup(complete_df, moments_df, ["sensor_id"], "rows")
    scored_df = with_means_df.select(*complete_df.columns, score.alias("anomaly_score"))
    return scored_df.withColumn("is_anomaly", zeroifnull("anomaly_score") > threshold)


def impute_temperature(wide_df: DataFrame) -> DataFrame:
    """Estimate missing temperatures from vibration and pressure, with an intercept per sensor and shared slopes.

    Regressing the deviations from each sensor's means gives the same slopes as a dummy variable per sensor would.
    """
    predictors = MEASURE_COLUMNS[1:]
    valid_df = wide_df.filter(col("sensor_id").isNotNull() & all_finite(*predictors))
    moments_df = materialize(compute_sensor_moments(valid_df))
    covariance = compute_pooled_covariance(moments_df)
    precision = _invert_covariance(covariance[1:, 1:])
    estimate = lit(None).cast("double")
    if precision is not None:
        estimate = col("avg_temperature") + _weighted_residuals(
            precision @ covariance[0, 1:], predictors
        )

    missing_df = (
        valid_df.filter(finite_or_null("temperature").isNull())
        .select("sensor_id", "reading_time", *predictors)
        .distinct()
    )
    affected_sensors_df = moments_df.withColumn(
        "failures", col("rows") - col("complete")
    ).filter(col("failures") > 0)
    with_means_df = join_salted_lookup(
        missing_df, affected_sensors_df, ["sensor_id"], "failures"
    )
    return with_means_df.select(
        *missing_df.columns, estimate.alias("estimated_temperature")
    )

"""One-step-ahead forecasts from a median autoregression shared by all sensors.

A forecast starts from the previous value and adds reversion terms towards the series' rolling median and its lag-2
value. The weights depend on the regime: an excursion tends to persist within a run and to end after a gap. The terms
are differences within one series, so the same weights apply to every metric and unit.
"""

import logging
from datetime import datetime, timedelta
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lag,
    lit,
    rint,
    size,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from gaugeline.functions.readings import finite_or_null
from gaugeline.functions.times import timestamp_literal
from gaugeline.operators.ordered import BoundedWindowColumns
from gaugeline.operators.series import SERIES_KEYS, TIME, VALUE, order_series_points

# Number of preceding points used for the rolling median and interquartile range (IQR).
LOOKBACK_POINTS = 16
GAP_THRESHOLD = timedelta(minutes=30)
# In IQRs: values within NEAR of each other are similar; one beyond WILD from the median may be a sensor fault.
NEAR, WILD = 2, 10
REVERSION_FEATURES = ("to_usual", "to_earlier")
# Regimes (the `situation` column) are encoded as 2 * (after a gap) + (far from the rolling median).
NUM_REGIMES = 4

log = logging.getLogger(__name__)


def _build_lag_features(window: WindowSpec) -> dict[str, Column]:
    return {
        "previous_value": lag(VALUE).over(window),
        "earlier_value": lag(VALUE, 2).over(window),
        "after_pause": col(TIME) - lag(TIME).over(window) > GAP_THRESHOLD,
        "past": sort_array(
            collect_list(VALUE).over(window.rowsBetween(-LOOKBACK_POINTS, -1))
        ),
    }


def _lookback_quantile(quantile: float) -> Column:
    return get("past", rint(quantile * (size("past") - 1)).cast("int"))


def steps(readings_df: DataFrame) -> DataFrame:
    """Build features for every point except the first of each series, from its timestamp and strictly earlier points."""
    previous, median, iqr, base_value = map(
        col, ("previous_value", "usual", "spread", "start")
    )
    is_outlier = F.abs(previous - median) > greatest(WILD * iqr, 3 * F.abs(median))
    median_diff = median - base_value
    lag2_diff = col("earlier_value") - base_value
    return (
        order_series_points(
            readings_df,
            BoundedWindowColumns(_build_lag_features, before=LOOKBACK_POINTS),
        )
        .rows.filter(previous.isNotNull())
        .withColumns(
            {
                "usual": _lookback_quantile(0.5),
                "spread": _lookback_quantile(0.75) - _lookback_quantile(0.25),
            }
        )
        .withColumn("start", when(is_outlier, median).otherwise(previous))
        .select(
            *SERIES_KEYS,
            TIME,
            VALUE,
            previous,
            base_value,
            median_diff.alias("to_usual"),
            when(F.abs(lag2_diff) <= NEAR * iqr, lag2_diff)
            .otherwise(0.0)
            .alias("to_earlier"),
            (
                2 * col("after_pause").cast("int")
                + (F.abs(median_diff) > NEAR * iqr).cast("int")
            ).alias("situation"),
            (iqr + F.abs(median_diff)).alias("scale"),
        )
    )


def _predict_value(weights: np.ndarray) -> Column:
    terms = (
        get(lit(regime_weights.tolist()), "situation") * col(feature)
        for feature, regime_weights in zip(REVERSION_FEATURES, weights.T)
    )
    return sum(terms, col("start"))


def fit(
    features_df: DataFrame,
    cutoff: datetime,
    tolerance: float = 0.01,
    max_iterations: int = 50,
) -> np.ndarray:
    """Fit the per-regime feature weights that minimize absolute error on the rows before `cutoff`.

    Uses iteratively reweighted least squares: each iteration sums the normal equations in one aggregation. Residuals
    are normalized by each row's `scale`, and a small ridge penalty keeps the weights of rare regimes near zero.
    Stops once no weight changes by more than `tolerance`, and logs a warning if the fit does not converge.
    """
    train_df = features_df.filter(col(TIME) < timestamp_literal(cutoff))
    scale = col("scale")
    feature_cols = list(map(col, REVERSION_FEATURES))
    weights = np.zeros((NUM_REGIMES, len(REVERSION_FEATURES)))
    for _ in range(max_iterations):
        previous_weights = weights.copy()
        abs_residual = greatest(F.abs(col(VALUE) - _predict_value(weights)), scale / 10)
        terms = (
            try_divide(a * b, scale * abs_residual)
            for a, b in product(
                feature_cols, [*feature_cols, col(VALUE) - col("start")]
            )
        )
        sums = array(*(zeroifnull(F.sum(finite_or_null(term))) for term in terms))
        for regime, flat_sums in train_df.groupBy("situation").agg(sums).collect():
            equations = np.reshape(flat_sums, (len(REVERSION_FEATURES), -1))
            weights[regime] = np.linalg.solve(
                equations[:, :-1] + np.eye(len(REVERSION_FEATURES)), equations[:, -1]
            )
        if np.abs(weights - previous_weights).max() <= tolerance:
            return weights
    log.warning(
        "The forecast's weights had not settled after %d passes", max_iterations
    )
    return weights


def forecast(weights: np.ndarray, features_df: DataFrame) -> DataFrame:
    """Return each point with its `forecast_value`, which is always finite."""
    prediction = coalesce(finite_or_null(_predict_value(weights)), "start")
    return features_df.select(
        *SERIES_KEYS, TIME, VALUE, "previous_value", prediction.alias("forecast_value")
    )

"""Predict the probability that a non-critical series becomes critical before the next run."""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lag,
    lit,
    log1p,
    row_number,
    sqrt,
    when,
)

from gaugeline.functions.folds import least
from gaugeline.functions.readings import CRITICAL_THRESHOLD
from gaugeline.functions.times import HALF_HOUR, seconds_between, timestamp_literal
from gaugeline.operators.ordered import BoundedWindowColumns
from gaugeline.operators.series import SERIES_KEYS, TIME, VALUE, order_series_points

SHORT_PAST, LONG_PAST = 4, 30
# Exponential decay scale: closeness halves about every seven units below the critical threshold.
CLOSENESS_SCALE = 10
# Fractions between 0 and 1 are multiplied by this factor and summed as integers.
FIXED_POINT_SCALE = 2**30
FEATURES = (
    "closeness",
    "short_closeness",
    "long_closeness",
    "critical_share",
    "unrest",
    "log_pause",
    "maturity",
)


def _build_features(window: WindowSpec) -> dict[str, Column]:
    """Build features from a point and its history, bounded so that a faulty sensor's 9999 weighs no more than a 91."""

    def count_window_rows(lookback: int) -> Column:
        return F.least(row_number().over(window), lit(lookback + 1))

    def rolling_mean(fraction: Column, lookback: int) -> Column:
        """Compute a rolling mean by differencing cumulative sums, so Spark need not re-sum the frame for each row.

        Fixed-point arithmetic keeps the difference exact.
        """
        cumulative_sum = F.sum((fraction * FIXED_POINT_SCALE).cast("long")).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            (cumulative_sum - lag(cumulative_sum, lookback + 1, 0).over(window))
            / FIXED_POINT_SCALE
            / count_window_rows(lookback)
        )

    closeness = exp(
        F.least(col(VALUE) - CRITICAL_THRESHOLD, lit(0.0)) / CLOSENESS_SCALE
    )
    long_closeness = rolling_mean(closeness, LONG_PAST)
    variance = rolling_mean(closeness**2, LONG_PAST) - long_closeness**2
    return {
        "closeness": closeness,
        "short_closeness": rolling_mean(closeness, SHORT_PAST),
        "long_closeness": long_closeness,
        "critical_share": rolling_mean(
            (col(VALUE) > CRITICAL_THRESHOLD).cast("double"), LONG_PAST
        ),
        "unrest": sqrt(greatest(variance, lit(0.0))),
        "log_pause": log1p(
            coalesce(seconds_between(lag(TIME).over(window), TIME), lit(86_400.0))
        ),
        "maturity": count_window_rows(LONG_PAST) / LONG_PAST,
    }


def build_labeled_examples(
    readings_df: DataFrame, horizon: timedelta = HALF_HOUR
) -> DataFrame:
    """Return the non-critical points with backward-looking features and the forward-looking `turned_critical` label."""
    is_critical = col(VALUE) > CRITICAL_THRESHOLD
    series = order_series_points(
        readings_df, BoundedWindowColumns(_build_features, before=LONG_PAST)
    )
    with_next_alarm_df = series.with_running(
        reverse=True, next_alarm=least(when(is_critical, col(TIME)))
    ).rows
    label = coalesce(col("next_alarm") - col(TIME) <= horizon, lit(False))
    return with_next_alarm_df.filter(~is_critical).select(
        *SERIES_KEYS,
        TIME,
        VALUE,
        label.alias("turned_critical"),
        (col(TIME) + horizon).alias("known_at"),
        *FEATURES,
    )


def fit(examples_df: DataFrame, cutoff: datetime) -> PipelineModel:
    """Fit a logistic regression on examples whose label was known before `cutoff`.

    Return an empty model if there are none.
    """
    train_df = examples_df.filter(col("known_at") < timestamp_literal(cutoff))
    if train_df.isEmpty():
        return PipelineModel([])
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(maxIter=25, regParam=1e-3, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", col("turned_critical").cast("double"))
    )


def score(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    """Return the examples with their predicted `risk`. An empty model predicts 0.5 for every example."""
    risk = vector_to_array(col("probability"))[1] if model.stages else lit(0.5)
    return model.transform(examples_df).select(
        *SERIES_KEYS, TIME, VALUE, "turned_critical", risk.alias("risk")
    )

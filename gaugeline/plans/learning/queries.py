"""Queries that fit and apply models on a data directory. Predictive models train only on data before the cutoff."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.functions.times import timestamp_literal
from gaugeline.learning import (
    clusters,
    early_warning,
    forecast,
    regression,
    shapes,
    status,
)
from gaugeline.plans.inputs import read_typed
from gaugeline.plans.periods import PERIOD_START, RUN_TIME, TRAINING_CUTOFF
from gaugeline.schemas import MESSAGE_ID_COLUMNS
from gaugeline.sources.tables import read_table
from gaugeline.storage.scratch import materialize, create_scratch_folder
from gaugeline.storage.table import Table


def status_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a classifier for device-reported status, then predict the status of readings from the cutoff on."""
    examples_df = materialize(status.build_examples(read_typed(spark, data_dir)))
    is_training = col("create_time") < timestamp_literal(cutoff)
    model_table = Table(spark, create_scratch_folder(spark, "status-model")).replace(
        status.fit(examples_df.filter(is_training))
    )
    predictions_df = status.predict(
        model_table.read(), examples_df.filter(~is_training)
    )
    return predictions_df.select(
        *MESSAGE_ID_COLUMNS, "reported_status", "predicted_status", "confidence"
    )


def critical_early_warning(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a model for the risk of an alarm within 30 minutes, then score readings from the cutoff on."""
    examples_df = materialize(
        early_warning.build_labeled_examples(
            read_table(spark, data_dir, "staged_readings")
        )
    )
    model = early_warning.fit(examples_df, cutoff)
    model.save(create_scratch_folder(spark, "early-warning-model").uri)
    return early_warning.score(
        model,
        examples_df.filter(col("ingestion_timestamp") >= timestamp_literal(cutoff)),
    )


def next_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each reading from the cutoff on, using the readings that precede it."""
    steps_df = materialize(
        forecast.steps(read_table(spark, data_dir, "staged_readings"))
    )
    holdout_df = steps_df.filter(
        col("ingestion_timestamp") >= timestamp_literal(cutoff)
    )
    return forecast.forecast(forecast.fit(steps_df, cutoff), holdout_df)


def drift_to_limit(
    spark: SparkSession,
    data_dir: str,
    since: datetime = PERIOD_START,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Estimate each series' recent drift and the days remaining until it reaches the critical limit."""
    return regression.drift_to_limit(
        read_table(spark, data_dir, "staged_readings"), since, now
    )


def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlations between temperature, vibration and pressure for each sensor."""
    return regression.compute_metric_correlations(
        read_table(spark, data_dir, "wide_readings")
    )


def multivariate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for the measures in each wide row."""
    return regression.score_multivariate_anomalies(
        read_table(spark, data_dir, "wide_readings")
    )


def virtual_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute temperatures for failed probes from vibration and pressure."""
    return regression.impute_temperature(read_table(spark, data_dir, "wide_readings"))


def sensor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the sensors into four operating profiles."""
    return clusters.cluster_sensors(read_table(spark, data_dir, "wide_readings"))


def trend_shape_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the typical shapes of temperature and vibration sequences, and rank all sequences by novelty."""
    return shapes.score_shape_anomalies(read_table(spark, data_dir, "staged_readings"))

"""Cluster sensors into operating profiles based on their mean measurements."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from gaugeline.learning.regression import filter_complete_rows
from gaugeline.schemas import MEASURE_COLUMNS
from gaugeline.storage.scratch import materialize

PROFILE_COLUMNS = [f"avg_{name}" for name in MEASURE_COLUMNS]
# A standard deviation this small relative to the mean is floating-point error on a constant feature.
VARIANCE_EPSILON = 1e-12

log = logging.getLogger(__name__)


def cluster_sensors(
    wide_df: DataFrame,
    num_clusters: int = 4,
    max_unexplained_variance: float = 0.25,
    max_attempts: int = 10,
) -> DataFrame:
    """Return each sensor's mean measures and its k-means cluster, fitted on standardized features.

    K-means can converge to a poor local optimum, so it is run up to `max_attempts` times, until no cluster is empty
    and the fraction of unexplained variance is at most `max_unexplained_variance`. If no attempt qualifies, the best
    model is used and a warning is logged.
    """
    mean_exprs = (
        avg(name).alias(alias) for name, alias in zip(MEASURE_COLUMNS, PROFILE_COLUMNS)
    )
    profiles_df = materialize(
        filter_complete_rows(wide_df).groupBy("sensor_id").agg(*mean_exprs)
    )
    sensor_count, means, stddevs = profiles_df.agg(
        count("*"),
        array(*map(avg, PROFILE_COLUMNS)),
        array(*map(stddev_pop, PROFILE_COLUMNS)),
    ).first()
    scaled_cols = {
        f"scaled_{name}": (col(name) - mean) / stddev
        for name, mean, stddev in zip(PROFILE_COLUMNS, means, stddevs)
        if sensor_count and stddev > VARIANCE_EPSILON * abs(mean)
    }
    if not scaled_cols:
        return profiles_df.withColumn("cluster_id", lit(0))

    features_df = VectorAssembler(
        inputCols=list(scaled_cols), outputCol="features"
    ).transform(profiles_df.withColumns(scaled_cols))

    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
        return num_clusters - non_empty_count, model.summary.trainingCost / (
            sensor_count * len(scaled_cols)
        )

    # The default solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters, solver="row", maxIter=100, predictionCol="cluster_id"
    )
    models = []
    for seed in range(max_attempts):
        models.append(
            kmeans.fit(
                features_df, {kmeans.seed: seed, kmeans.initSteps: 2 + min(seed, 3)}
            )
        )
        if evaluate_model(models[-1]) <= (0, max_unexplained_variance):
            break
    else:
        message = "After %d attempts, k-means leaves %d clusters unused and %.2f of the variance unexplained"
        log.warning(message, max_attempts, *min(map(evaluate_model, models)))
    return (
        min(models, key=evaluate_model)
        .transform(features_df)
        .select("sensor_id", *PROFILE_COLUMNS, "cluster_id")
    )

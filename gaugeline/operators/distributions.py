"""Density estimates and samples for plotting datasets that are too large to send to a browser."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    lit,
    rint,
    row_number,
    sequence,
    stddev,
    xxhash64,
)

from gaugeline.functions.readings import health_flag, is_finite
from gaugeline.operators.joins import join_salted_lookup
from gaugeline.operators.series import SERIES_KEYS, TIME, VALUE, points
from gaugeline.storage.scratch import materialize

GROUP_KEYS = ("metric_name", "status")
# Binning values at this resolution changes the density estimate by less than 0.2%.
BINS_PER_BANDWIDTH = 64


def compute_violin_density(master: DataFrame, steps: int = 50) -> DataFrame:
    """Compute a Gaussian kernel density estimate per metric and health flag, on an even grid from min to max.

    The bandwidth follows Silverman's rule. Kernels are summed over narrow bins instead of individual values, so the
    cost per grid point depends on a group's value range rather than its row count.
    """
    value = col(VALUE)
    min_value = col("lowest")
    group_size = col("size")
    bandwidth = col("bandwidth")
    values = master.filter(is_finite(value)).select(
        "sensor_id", "metric_name", health_flag().alias("status"), value
    )
    group_stats = values.groupBy(*GROUP_KEYS).agg(
        count("*").alias("size"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        (1.06 * stddev(value) * F.pow(count("*"), -0.2)).alias("bandwidth"),
    )
    non_constant_groups = materialize(
        group_stats.filter((min_value < col("highest")) & (bandwidth > 0))
    )
    bins = (
        join_salted_lookup(values, non_constant_groups, GROUP_KEYS, "size")
        .groupBy(
            *non_constant_groups.columns,
            rint((value - min_value) / bandwidth * BINS_PER_BANDWIDTH)
        )
        .agg(count("*").alias("weight"), avg(value).alias("center"))
    )
    fraction = col("step") / (steps - 1)
    distance = (col("grid_value") - col("center")) / bandwidth
    bin_density = (
        col("weight")
        * exp(-distance * distance / 2)
        / (group_size * bandwidth * math.sqrt(2 * math.pi))
    )
    return (
        bins.withColumn("step", explode(sequence(lit(0), lit(steps - 1))))
        .withColumn(
            "grid_value", min_value * (1 - fraction) + col("highest") * fraction
        )
        .groupBy(*GROUP_KEYS, "step", "grid_value", "bandwidth")
        .agg(F.sum(bin_density).alias("density"))
    )


def stratified_sample(readings: DataFrame, per_stratum: int = 200) -> DataFrame:
    """Sample points uniformly per metric and health flag, and include each stratum's size.

    The points with the smallest hashes are selected, so the sample is unaffected by row order, duplicates or retries,
    and each task sends at most `per_stratum` rows per stratum to the ranking shuffle.
    """
    flagged = points(readings).withColumn("status", health_flag())
    stratum_sizes = flagged.groupBy(*GROUP_KEYS).agg(count("*").alias("stratum_size"))
    hash_window = Window.partitionBy(*GROUP_KEYS).orderBy(
        xxhash64(*SERIES_KEYS, TIME), "sensor_id", TIME
    )
    sampled = flagged.withColumn("draw", row_number().over(hash_window)).filter(
        col("draw") <= per_stratum
    )
    return sampled.join(stratum_sizes, list(GROUP_KEYS)).select(
        *SERIES_KEYS, TIME, VALUE, "status", "stratum_size"
    )

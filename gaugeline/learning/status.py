"""Predict the status that a device would report for a reading.

Devices compare a value against thresholds that depend on the metric and its unit. The model is a frequency table of
reported statuses per metric name and narrow value bin. Sparse bins back off to wider bins and then to all metrics
combined. Because the model consists only of counts, it is fitted in a single pass, scales to any number of metric
names and does not depend on how the data is partitioned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    asinh,
    coalesce,
    col,
    collect_list,
    element_at,
    floor,
    inline,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
    zip_with,
)

from gaugeline.functions.readings import DEVICE_STATUSES, all_not_null
from gaugeline.operators.bronze import deduplicate_messages
from gaugeline.operators.joins import join_lookup, join_salted_lookup
from gaugeline.storage.scratch import materialize

# The finest bins are 0.5% wide.
BINS_PER_LOG_UNIT = 200
# From general to specific: whether to group by metric name, and how many low bits of the bin index to drop.
BACKOFF_LEVELS = ((False, None), (False, 4), (True, 6), (True, 3), (True, 0))
# A level's own counts outweigh the prior from the more general levels once it has this many readings.
PRIOR_WEIGHT = 10
CELL_KEYS = ("level", "cell_name", "cell_band")


def build_examples(typed_df: DataFrame) -> DataFrame:
    """Return deduplicated readings with a name and a value. `reported_status` is null for unknown statuses."""
    known_status = when(col("status").isin(*DEVICE_STATUSES), col("status"))
    valid_df = typed_df.filter(all_not_null("metric_name", "metric_value")).withColumn(
        "reported_status", known_status
    )
    return deduplicate_messages(
        valid_df, "create_time", "metric_name", "metric_value", "reported_status"
    )


def _with_value_bin(readings: DataFrame) -> DataFrame:
    return readings.withColumn("band", floor(asinh("metric_value") * BINS_PER_LOG_UNIT))


def _explode_cells() -> Column:
    """Return a generator expression that emits the cell key of a metric name and bin at each backoff level."""
    cells = (
        struct(
            lit(level).alias("level"),
            when(lit(by_name), col("metric_name")).alias("cell_name"),
            (lit(0) if shift_bits is None else shiftright("band", shift_bits))
            .cast("long")
            .alias("cell_band"),
        )
        for level, (by_name, shift_bits) in enumerate(BACKOFF_LEVELS)
    )
    return inline(array(*cells))


def fit(training_df: DataFrame) -> DataFrame:
    """Fit the model by counting the labelled examples of each status per cell."""
    labelled_df = _with_value_bin(
        training_df.filter(col("reported_status").isNotNull())
    )
    bin_counts = labelled_df.groupBy("metric_name", "band", "reported_status").count()
    counts = (
        F.sum(when(col("reported_status") == status, col("count")).otherwise(0))
        for status in DEVICE_STATUSES
    )
    return (
        bin_counts.select("*", _explode_cells())
        .groupBy(*CELL_KEYS)
        .agg(array(*counts).alias("counts"))
    )


def predict(model: DataFrame, readings: DataFrame) -> DataFrame:
    """Add `predicted_status` and its estimated probability, `confidence`, to readings with a name and a value."""
    binned_df = _with_value_bin(readings)
    bin_counts = binned_df.groupBy("metric_name", "band").agg(
        F.count("*").alias("readings")
    )

    def apply_smoothing(prior: Column, cell: Column) -> Column:
        total_weight = PRIOR_WEIGHT + sum(
            cell["counts"][i] for i in range(len(DEVICE_STATUSES))
        )
        posterior = zip_with(
            cell["counts"],
            prior,
            lambda count, prob: (count + PRIOR_WEIGHT * prob) / total_weight,
        )
        return coalesce(posterior, prior)

    uniform_prior = lit([1 / len(DEVICE_STATUSES)] * len(DEVICE_STATUSES))
    levels = sort_array(collect_list(struct("level", "counts")))
    best_index = array_position("shares", array_max("shares")).cast("int")
    predictions = (
        join_lookup(bin_counts.select("*", _explode_cells()), model, CELL_KEYS)
        .groupBy(*bin_counts.columns)
        .agg(aggregate(levels, uniform_prior, apply_smoothing).alias("shares"))
        .select(
            *bin_counts.columns,
            element_at(lit(list(DEVICE_STATUSES)), best_index).alias(
                "predicted_status"
            ),
            array_max("shares").alias("confidence"),
        )
    )
    scored_df = join_salted_lookup(
        binned_df, materialize(predictions), ["metric_name", "band"], "readings"
    )
    return scored_df.drop("band", "readings")

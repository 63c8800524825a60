"""Mergeable partial aggregates, for updating tables incrementally without rereading old readings."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, try_divide
from pyspark.sql.types import DataType, StructType

from gaugeline.functions.readings import CRITICAL_THRESHOLD
from gaugeline.schemas import COUNT, NUMBER, build_schema

ADDITIVE_COLUMNS = {
    "reading_count": COUNT,
    "value_count": COUNT,
    "critical_count": COUNT,
    "value_sum": NUMBER,
}


def schema(**keys: DataType) -> StructType:
    return build_schema(**keys, **ADDITIVE_COLUMNS, min_value=NUMBER, max_value=NUMBER)


def build_partial_aggs(value: Column) -> list[Column]:
    """Build the expressions that compute partial aggregates from readings."""
    return [
        count("*").alias("reading_count"),
        count(value).alias("value_count"),
        count_if(value > CRITICAL_THRESHOLD).alias("critical_count"),
        F.sum(value).alias("value_sum"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def build_merge_aggs() -> list[Column]:
    """Build the expressions that merge several partial aggregates into one."""
    sums = (F.sum(name).alias(name) for name in ADDITIVE_COLUMNS)
    return [
        *sums,
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]


def make_aggregate_merger(
    keys: Sequence[str],
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a function that merges new partial aggregates into the stored ones by key."""
    return (
        lambda stored, new: stored.unionByName(new)
        .groupBy(*keys)
        .agg(*build_merge_aggs())
    )


def mean() -> Column:
    return try_divide("value_sum", "value_count")

"""Mergeable aggregates that can be computed as partial results and then combined."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    first,
    lit,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from gaugeline.functions.times import as_column

# Applies a window spec to an aggregate expression, or returns it unchanged for use in `agg`.
AggregateWrapper = Callable[[Column], Column]


class MergeableAggregate(NamedTuple):
    """Functions to aggregate raw rows, aggregate partial results, and merge two partial results.

    Nulls are ignored, and the result is null if there are no non-null values.
    """

    of_rows: Callable[[AggregateWrapper], Column]
    of_parts: Callable[[Column, AggregateWrapper], Column]
    merge: Callable[[Column, Column], Column]


def _reaggregatable(
    agg_fn: Callable[[Column], Column],
    merge_fn: Callable[..., Column],
    value: Column | str,
) -> MergeableAggregate:
    return MergeableAggregate(
        lambda over: over(agg_fn(as_column(value))),
        lambda partial, over: over(agg_fn(partial)),
        merge_fn,
    )


def greatest(value: Column | str) -> MergeableAggregate:
    return _reaggregatable(F.max, F.greatest, value)


def least(value: Column | str) -> MergeableAggregate:
    return _reaggregatable(F.min, F.least, value)


def total(value: Column | str) -> MergeableAggregate:
    return _reaggregatable(
        F.sum, lambda left, right: coalesce(left + right, left, right), value
    )


def row_count() -> MergeableAggregate:
    return total(lit(1))


def value_count(value: Column | str) -> MergeableAggregate:
    return total(when(as_column(value).isNotNull(), 1))


def moments(value: Column | str) -> MergeableAggregate:
    """Aggregate into a struct of `n`, `mean` and `m2` (the sum of squared deviations from the mean).

    Partial results are merged with the parallel variance algorithm (Chan, Golub and LeVeque, 1979). A naive sum
    of squares would suffer catastrophic cancellation when the variance is small relative to the mean.
    """

    def to_struct(n: Column, mean: Column, m2: Column) -> Column:
        return when(n > 0, struct(n.alias("n"), mean.alias("mean"), m2.alias("m2")))

    def aggregate_rows(over: AggregateWrapper) -> Column:
        n = over(count(value))
        return to_struct(n, over(avg(value)), over(var_pop(value)) * n)

    def aggregate_partials(partial: Column, over: AggregateWrapper) -> Column:
        reference_mean = over(first(partial["mean"], ignorenulls=True))
        offset = zeroifnull(partial["mean"] - reference_mean)
        n = over(F.sum(partial["n"]))
        offset_sum = over(F.sum(partial["n"] * offset))
        return to_struct(
            n,
            reference_mean + offset_sum / n,
            over(F.sum(partial["m2"] + partial["n"] * offset * offset))
            - offset_sum * offset_sum / n,
        )

    def merge(left: Column, right: Column) -> Column:
        n = left["n"] + right["n"]
        delta = right["mean"] - left["mean"]
        mean_shift = delta * right["n"] / n
        return coalesce(
            to_struct(
                n,
                left["mean"] + mean_shift,
                left["m2"] + right["m2"] + delta * mean_shift * left["n"],
            ),
            left,
            right,
        )

    return MergeableAggregate(aggregate_rows, aggregate_partials, merge)

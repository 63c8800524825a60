"""Test that approximate results stay within their error bounds of the exact results."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import rand

from gaugeline import schemas
from gaugeline.functions.times import timestamp_literal
from gaugeline.operators import distributions, series, sketches
from gaugeline.plans.inputs import read_silver, read_typed
from gaugeline.plans.sketches import queries
from gaugeline.session import session_settings
from tests import samples
from tests.comparison import assert_rows_equal
from tests.samples import INFINITY, NAN, START, make_df


@pytest.fixture(params=["odd rows", "sample tables"])
def data_dir(request, odd_data, data_root) -> str:
    return odd_data if request.param == "odd rows" else str(data_root / "sf0.01")


def assert_quantiles(values: list[float], estimates: dict[float, float]) -> None:
    for probability, estimate in estimates.items():
        assert (
            sum(value < estimate for value in values)
            <= (probability + 0.001) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (probability - 0.001) * len(values) - 1
        )
        assert min(values) <= estimate <= max(values)


def test_value_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in read_typed(spark, data_dir).filter("metric_value IS NOT NULL").collect():
        groups[row.metric_name, row.status].append(row.metric_value)
    for row in queries.approx_value_quantiles(spark, data_dir).collect():
        values = groups.pop((row.metric_name, row.status))
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        assert_quantiles(
            values, {0.25: row.q1, 0.5: row.median_value, 0.75: row.q3, 0.99: row.p99}
        )
    assert not groups


def test_arrival_lag(spark, data_dir):
    lags_by_date = defaultdict(list)
    for row in set(
        read_typed(spark, data_dir).filter("ingestion_timestamp IS NOT NULL").collect()
    ):
        lags_by_date[row.create_time.date()].append(
            (row.create_time - row.ingestion_timestamp).total_seconds()
        )
    for row in queries.approx_arrival_lag(spark, data_dir).collect():
        lags = lags_by_date.pop(row.arrival_date)
        assert row[1:4] == (
            len(lags),
            sum(lag < 0 for lag in lags),
            sum(lag > 3600 for lag in lags),
        )
        assert_quantiles(
            lags, {0.5: row.p50_seconds, 0.95: row.p95_seconds, 0.99: row.p99_seconds}
        )
    assert not lags_by_date


def test_active_sensors(spark, data_dir):
    daily_sensors = defaultdict(set)
    for row in (
        read_silver(spark, data_dir)
        .dropna(subset=["metric_name", "ingestion_timestamp"])
        .collect()
    ):
        daily_sensors[row.ingestion_timestamp.date(), row.metric_name].add(
            row.sensor_id
        )
    actual = queries.approx_active_sensors(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(daily_sensors)
    for day, metric, daily_count, weekly_count in actual:
        weekly_sensors = set().union(
            *(
                daily_sensors.get((day - timedelta(days=age), metric), ())
                for age in range(7)
            )
        )
        assert (daily_count, weekly_count) == pytest.approx(
            (len(daily_sensors[day, metric]), len(weekly_sensors)), rel=0.05, abs=2
        )


def test_sensor_sketches_stay_small_at_high_cardinality(spark):
    sensors_df = spark.range(300_000).selectExpr(
        "string(id) AS sensor_id", "'m' AS metric_name"
    )
    daily_df = sketches.build_daily_sensor_sketches(
        sensors_df.withColumn("ingestion_timestamp", timestamp_literal(START))
    )
    assert len(daily_df.first().sketch) < 20_000
    assert sketches.active_sensors(daily_df).first().sensors_week == pytest.approx(
        300_000, rel=0.05
    )


@pytest.mark.parametrize(
    "arrange", [list, sorted, lambda rows: random.Random(1).sample(rows, len(rows))]
)
def test_finds_heavy_hitters_with_more_keys_than_counters(spark, arrange):
    rows = [(0, f"quiet{i}") for i in range(30_000)] + [(1, "alone")]
    rows += [
        (0, f"loud{size}")
        for size in (150, 166, 170, 205, 209, 210, 700, 10_000)
        for _ in range(size)
    ]
    exact_counts = Counter(rows)
    partition_sizes = Counter(partition for partition, _ in rows)
    messages_df = make_df(
        spark,
        [(partition, 0, None, key) for partition, key in [*arrange(rows), (0, None)]],
        schemas.MESSAGE,
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3000"}
    ):
        actual = {
            row[:2]: row for row in sketches.find_heavy_hitters(messages_df).collect()
        }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * partition_sizes[key[0]]
    } <= set(actual)
    for key, row in actual.items():
        assert row.partition_rows == partition_sizes[key[0]]
        assert exact_counts[key] >= 0.004 * row.partition_rows
        assert abs(row.estimated_rows - exact_counts[key]) <= 0.001 * row.partition_rows


def test_violin_density_approximates_exact_kde(spark):
    rng = random.Random(8)
    groups = {
        ("m", "HEALTHY"): [rng.gauss(rng.choice([20, 50]), 4) for _ in range(3000)]
        + [-999.0],
        ("m", "CRITICAL"): [91.0] * 500 + [9999.0],
        (None, "WARNING"): [80.0, 90.0],
    }
    excluded_rows = [("flat", 0.1)] * 7 + [("m", NAN), ("m", INFINITY), ("m", None)]
    rows = [
        (metric, value) for (metric, _), values in groups.items() for value in values
    ] + excluded_rows
    master_df = make_df(
        spark, [(str(i), *row) for i, row in enumerate(rows)], schemas.MASTER
    )
    actual = distributions.compute_violin_density(master_df).orderBy("step").collect()
    assert {row[:2] for row in actual} == set(groups)
    for group, values in groups.items():
        steps, grid, bandwidths, density = np.array(
            [row[2:] for row in actual if row[:2] == group]
        ).T
        bandwidth = 1.06 * np.std(values, ddof=1) * len(values) ** -0.2
        distances = (grid[:, None] - values) / bandwidth
        exact_density = (
            np.exp(-(distances**2) / 2).mean(axis=1) / bandwidth / math.sqrt(math.tau)
        )
        assert list(steps) == list(range(50))
        assert grid == pytest.approx(np.linspace(min(values), max(values), 50))
        assert bandwidths == pytest.approx(bandwidth)
        assert density == pytest.approx(exact_density, abs=0.002 * exact_density.max())


def test_stratified_sample_is_uniform_and_deterministic(spark):
    rows = samples.series("s", [i / 100 for i in range(5000)])
    rows += samples.series("rare", [99.0, 99.0, NAN, None])
    readings_df = make_df(spark, rows, schemas.READING)
    sampled = distributions.stratified_sample(readings_df).collect()
    assert Counter((row.status, row.stratum_size) for row in sampled) == {
        ("HEALTHY", 5000): 200,
        ("CRITICAL", 2): 2,
    }
    assert {row[:4] for row in sampled} <= set(
        map(tuple, series.points(readings_df).collect())
    )
    healthy_values = sorted(
        row.metric_value for row in sampled if row.status == "HEALTHY"
    )
    assert (
        max(abs(rank / 200 - value / 50) for rank, value in enumerate(healthy_values))
        < 0.12
    )
    assert_rows_equal(
        distributions.stratified_sample(
            readings_df.union(readings_df).orderBy(rand(1))
        ),
        sampled,
    )

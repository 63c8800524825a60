"""Test fitted models for holdout accuracy, absence of look-ahead leakage and handling of degenerate input."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from gaugeline import schemas
from gaugeline.learning import clusters, early_warning, regression, shapes
from gaugeline.plans.learning import queries
from tests.comparison import assert_rows_equal
from tests.samples import NAN, at, make_df, payload, series, write_data_folder

CUTOFF = at(300)


def make_random_walk(count: int, seed: int) -> list[float]:
    rng, level, values = random.Random(seed), 0.0, []
    for _ in range(count):
        level = 0.9 * level + rng.gauss(0, 4)
        values.append(78 + level + rng.gauss(0, 2))
    return values


def test_status_classifier_beats_majority_class_baseline(spark, data_root):
    scored = queries.status_classifier(spark, str(data_root / "sf0.01")).toPandas()
    labeled = scored.dropna(subset="reported_status")
    baseline = labeled.reported_status.value_counts(normalize=True).max()
    assert (
        labeled.predicted_status == labeled.reported_status
    ).mean() >= baseline + 0.1
    assert scored.confidence.between(0, 1).all()


def test_status_classifier_learns_per_unit_thresholds_and_ignores_labels_after_cutoff(
    spark, tmp_path
):
    thresholds = {"Vibration (mm/s)": 5, "Pressure (hPa)": 1000}
    train_rows = [
        (metric, threshold * factor / 50, "CRITICAL" if factor > 50 else "OK")
        for metric, threshold in thresholds.items()
        for factor in range(25, 75)
    ]
    test_rows = [
        ("Vibration (mm/s)", 7, "WARNING"),
        ("Pressure (hPa)", 700, "ok"),
        ("unseen", -1e300, None),
    ]
    timestamped_rows = [(at(0), row) for row in train_rows * 5] + [
        (CUTOFF, row) for row in [*test_rows * 40, (None, 1, "OK")]
    ]
    rows = [
        (0, offset, create_time, None, payload("s", value, None, metric, status=status))
        for offset, (create_time, (metric, value, status)) in enumerate(
            timestamped_rows
        )
    ]
    scored = queries.status_classifier(
        spark, write_data_folder(tmp_path, sensor_messages=rows * 2), CUTOFF
    ).collect()
    assert Counter(row[2:4] for row in scored) == {
        ("WARNING", "CRITICAL"): 40,
        (None, "OK"): 80,
    }


def test_early_warning_meets_minimum_roc_auc(spark, data_root):
    scored = queries.critical_early_warning(spark, str(data_root / "sf0.01")).toPandas()
    n_pos = scored.turned_critical.sum()
    n_neg = (~scored.turned_critical).sum()
    assert (
        scored.risk.rank()[scored.turned_critical].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg) >= 0.65
    assert scored.risk.between(0, 1).all()


def test_early_warning_labels_use_30_minute_horizon(spark, tmp_path, tiny_blocks):
    rows = series("s", make_random_walk(300, seed=1))
    examples_df = early_warning.build_labeled_examples(
        make_df(spark, rows + rows[:9] + series("s", [NAN, None]), schemas.READING)
    )
    critical_times = [time for _, _, value, time in rows if value > 90]
    expected = [
        (
            time,
            any(
                time < critical_time <= time + timedelta(minutes=30)
                for critical_time in critical_times
            ),
        )
        for _, _, value, time in rows
        if value <= 90
    ]
    assert_rows_equal(
        examples_df.select("ingestion_timestamp", "turned_critical"), expected
    )


def test_early_warning_model_scores_match_after_save_and_load(spark, tmp_path):
    examples_df = early_warning.build_labeled_examples(
        make_df(spark, series("s", make_random_walk(300, seed=1)), schemas.READING)
    )
    model = early_warning.fit(examples_df, CUTOFF)
    model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert_rows_equal(
        early_warning.score(loaded_model, examples_df),
        early_warning.score(model, examples_df),
    )


def test_forecast_beats_previous_value_baseline(spark, data_root):
    forecasts = queries.next_value_forecast(spark, str(data_root / "sf0.01")).toPandas()
    assert np.isfinite(forecasts.forecast_value).all()
    mae = (
        forecasts[["forecast_value", "previous_value"]]
        .sub(forecasts.metric_value, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_value < mae.previous_value


def test_forecasts_all_but_first_point_without_training_data(
    spark, tmp_path, tiny_blocks
):
    values = make_random_walk(100, seed=2)
    rows = series("new", values, start=300) + series(
        "new", [NAN, None, -1.0], start=300
    )
    rows += series("single", [1.0], start=301)
    actual_df = queries.next_value_forecast(
        spark, write_data_folder(tmp_path, staged_readings=rows), CUTOFF
    )
    expected = [
        ("new", "m", at(300 + i), values[i], values[i - 1]) for i in range(1, 100)
    ]
    valid_df = actual_df.where(
        "NOT isnan(forecast_value) AND forecast_value IS NOT NULL"
    )
    assert_rows_equal(valid_df.drop("forecast_value"), expected)


@pytest.mark.parametrize(
    "query", [queries.critical_early_warning, queries.next_value_forecast]
)
def test_predictions_do_not_depend_on_future_data(spark, tmp_path_factory, query):
    past = make_random_walk(330, seed=3)
    predictions = []
    for future in ([20.0] * 40, [99.0] * 40):
        data_dir = write_data_folder(
            tmp_path_factory.mktemp("future"),
            staged_readings=series("s", past + future),
        )
        predictions.append(
            [
                (row[2], row[-1])
                for row in query(spark, data_dir, CUTOFF).collect()
                if row[2] < at(330)
            ]
        )
    assert predictions[0]
    assert_rows_equal(*predictions)


def test_clusters_are_compact_and_sensors_are_assigned_to_nearest_centroid(
    spark, data_root
):
    clustered = queries.sensor_clusters(spark, str(data_root / "sf0.01")).toPandas()
    profiles = clustered[clusters.PROFILE_COLUMNS]
    scaled = (profiles - profiles.mean()) / profiles.std(ddof=0)
    centroids = scaled.groupby(clustered.cluster_id).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == clustered.cluster_id).mean() >= 0.98
    assert (
        distances[clustered.index, clustered.cluster_id].sum()
        <= (scaled**2).sum().sum() / 4
    )


@pytest.mark.parametrize("profiles", [1, 2, 4])
def test_few_distinct_profiles_each_get_a_cluster(spark, profiles):
    rows = [
        (f"s{i}", [1.0, 1.1, 50.0, 90.0][i % profiles], 0.1, 0.1) for i in range(12)
    ]
    wide_df = make_df(
        spark,
        rows + rows[:1] + [("s0", NAN, 5.0, 5.0), (None, 1.0, 1.0, 1.0)],
        schemas.WIDE_READING,
    )
    actual = clusters.cluster_sensors(wide_df).collect()
    assert_rows_equal([row[:4] for row in actual], rows)
    assert len({row.cluster_id for row in actual}) == profiles
    assert len({(row.avg_temperature, row.cluster_id) for row in actual}) == profiles


@pytest.mark.parametrize(
    "pressure", [lambda vibration: 0.1, lambda vibration: 1000 + 3 * vibration]
)
def test_collinear_features_yield_null_scores_and_imputations(spark, pressure):
    rows = [
        ("s", math.sin(step), step / 10, pressure(step / 10)) for step in range(20)
    ] + [("s", None, 1.0, 2.0)]
    wide_df = make_df(spark, rows, schemas.WIDE_READING)
    assert_rows_equal(
        regression.score_multivariate_anomalies(wide_df).select(
            "anomaly_score", "is_anomaly"
        ),
        [(None, False)] * 20,
    )
    assert_rows_equal(
        regression.impute_temperature(wide_df), [("s", None, 1.0, 2.0, None)]
    )


def test_novel_shape_ranks_first_even_within_limits(spark, either_block_size):
    rng, rows = random.Random(9), []
    for run in range(150):
        length, slope, level = (
            rng.randrange(10, 30),
            rng.choice([-1, 1]),
            rng.uniform(40, 120),
        )
        values = [level + slope * step + rng.gauss(0, 0.5) for step in range(length)]
        rows += series(f"s{run % 10}", values, start=60 * run, metric="Temperature (C)")
    rows += series(
        "wobbling",
        [60 + math.sin(step * math.pi / 3) for step in range(24)],
        metric="temperature",
    )
    rows += series("short", [1.0, NAN, None, 3.0], metric="Vibration")
    rows += series("other", [1.0, 9.0] * 9, metric="Pressure")
    ranked = (
        shapes.score_shape_anomalies(make_df(spark, rows + rows[:40], schemas.READING))
        .orderBy("novelty_rank")
        .collect()
    )
    assert [row.novelty_rank for row in ranked] == list(range(1, 152))
    assert (ranked[0].sensor_id, ranked[0].point_count, ranked[0].within_limits) == (
        "wobbling",
        24,
        True,
    )
    assert ranked[0].novelty > 3 * ranked[1].novelty


def test_detects_brief_oscillation_in_long_run_among_noisy_short_runs(spark):
    rows = [
        row
        for run in range(200)
        for row in series(
            f"s{run % 10}",
            make_random_walk(8 + run % 9, seed=run),
            start=60 * run,
            metric="Vibration",
        )
    ]
    oscillating = [
        value + 25 * (-1) ** step * (90 <= step < 102)
        for step, value in enumerate(make_random_walk(200, seed=-1))
    ]
    rows += series("shaking", oscillating, metric="Vibration") + series(
        "flat", [0.1] * 20, metric="Vibration"
    )
    ranked = (
        shapes.score_shape_anomalies(make_df(spark, rows, schemas.READING))
        .orderBy("novelty_rank")
        .collect()
    )
    oscillating, flat = (
        next(row for row in ranked if row.sensor_id == sensor_id)
        for sensor_id in ("shaking", "flat")
    )
    assert {oscillating.novelty_rank, flat.novelty_rank} == {1, 2}
    assert at(95) <= oscillating.novel_at <= at(103)


def test_limits_are_per_metric_and_flat_runs_are_scored_by_rarity(spark):
    expected_within_limits = {("Temperature", 80.0): True, ("Temperature", 85.0): False}
    expected_within_limits |= {("Vibration", 5.0): True, ("Vibration", 6.0): False}
    rows = [
        row
        for metric, peak in expected_within_limits
        for row in series(str(peak), [peak] * 9, metric=metric)
    ]
    rows += [
        row
        for run in range(38)
        for row in series(f"s{run}", make_random_walk(9, seed=run), metric="Vibration")
    ]
    ranked = shapes.score_shape_anomalies(
        make_df(spark, rows, schemas.READING)
    ).collect()
    flat_runs = {
        (row.metric_name, row.peak_value): row
        for row in ranked
        if not row.sensor_id.startswith("s")
    }
    assert {
        key: row.within_limits for key, row in flat_runs.items()
    } == expected_within_limits
    assert flat_runs["Temperature", 85.0].novelty == 0
    assert {
        flat_runs["Vibration", 5.0].novelty_rank,
        flat_runs["Vibration", 6.0].novelty_rank,
    } == {2, 3}

"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest

from gaugeline.operators import audits
from gaugeline.plans import discover_queries
from tests.samples import messages

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, odd_data, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, odd_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}$", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name", ["sensor_metric_summary", "hourly_metric_stats", "master_full_load"]
)
def test_summaries_parse_each_payload_once_and_shuffle_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(") == 1
    assert count_nodes(plan, "Exchange") == 1
    assert "partial_" in plan
    assert "message_key" not in plan


@pytest.mark.parametrize("name", ["live_feed", "live_sensor_panel", "gold_kpis"])
def test_feeds_use_top_n_without_shuffle(plan_of, name):
    plan = plan_of(name)
    assert count_nodes(plan, "TakeOrderedAndProject") == 1
    assert count_nodes(plan, "Exchange") == 0


def test_time_range_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ingestion_timestamp",
        plan_of("drift_to_limit"),
    )


@pytest.mark.parametrize("name", ["worst_sensors_daily", "plot_point_sample"])
def test_top_n_per_group_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["alarm_episodes", "aligned_metrics", "sensor_catalog", "readings_as_of_history"],
)
def test_hot_keys_are_windowed_by_block_without_cross_joins_or_python_udfs(
    plan_of, tiny_blocks, name
):
    plan = plan_of(name)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_block" in window for window in windows)
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|Python", plan)


@pytest.mark.parametrize(
    "name", ["alarm_episodes", "health_durations", "aligned_metrics", "smoothed_trend"]
)
def test_series_are_deduplicated_and_windowed_in_one_shuffle_and_one_sort(
    plan_of, name
):
    plan = plan_of(name)
    assert (count_nodes(plan, "Exchange"), count_nodes(plan, "Sort")) == (1, 1)


@pytest.mark.parametrize("name", ["control_limits", "level_segments"])
def test_arrow_udfs_run_once_without_extra_shuffle(plan_of, name):
    plan = plan_of(name)
    assert (count_nodes(plan, "ArrowEvalPython"), count_nodes(plan, "Exchange")) == (
        1,
        1,
    )


def test_payloads_are_repartitioned_by_row_count_before_aggregation(spark, monkeypatch):
    monkeypatch.setattr(audits, "PAYLOADS_PER_TASK", 10, raising=False)
    counts = audits._count_fields(messages(spark, ['{"a": 1}'] * 195))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    post_shuffle, pre_shuffle = re.split(
        r"Exchange hashpartitioning\(partition_id#\w+, message_offset#\w+, 20\)", plan
    )
    assert "Aggregate" in post_shuffle and "Aggregate" not in pre_shuffle

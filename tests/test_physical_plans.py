"""Tests for optimizations that matter at scale but are only visible in the physical plan."""

import re

import pytest

from logweir.plans import catalogue


@pytest.fixture
def plan(spark, data_dir, capsys):
    def explain(name: str) -> str:
        catalogue()[name](spark, str(data_dir / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan_text: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan_text, re.MULTILINE))


def test_lines_are_parsed_once_and_partially_aggregated_before_shuffle(plan):
    plan_text = plan("popular_pages_from_logs")
    assert plan_text.count("regexp_replace(") == plan_text.count("gettimestamp(") == 1
    assert count_operators(plan_text, "Exchange") == 1 and "partial_count" in plan_text
    assert "EqualTo(log_tag,access)" in plan_text


def test_only_corrupt_records_are_reparsed(plan):
    plan_text = plan("read_json_topic")
    typed_parse = "from_json(StructField(@timestamp"
    initial_step, fallback_step = (
        step for step in plan_text.splitlines() if typed_parse in step
    )
    assert (
        initial_step.count(typed_parse)
        == fallback_step.count(typed_parse)
        == plan_text.count("regexp_extract_all(")
        == 1
    )
    corrupt_check_pattern = r"CASE WHEN \(+isnotnull\(_parsed#\d+\._unreadable\)"
    assert re.search(
        rf"{corrupt_check_pattern}.* THEN {re.escape(typed_parse)}.*regexp_extract_all\(",
        fallback_step,
    )


def test_scoring_avoids_python_udfs_and_traverses_tree_once(plan):
    plan_text = plan("explain_flags")
    assert "Python" not in plan_text and plan_text.count("lambdafunction(") == 1
    assert (
        "ReadSchema: struct<ts_ms:bigint,http_method:string,http_code:int,user_agent:string>"
        in plan_text
    )


@pytest.mark.parametrize(
    "name", ["popular_series", "latency_series", "malicious_series"]
)
def test_time_range_filters_are_pushed_down(plan, name):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(window_end.*LessThanOrEqual\(window_end",
        plan(name),
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_sections_per_window",
        "top_pages_per_section",
        "trending_sections",
        "slowest_requests",
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "latency_stats",
        "latency_incidents",
        "latency_percentiles",
        "section_health",
        "feature_drift",
        "threshold_sweep",
        "train_bayes_job",
        "watermark_delay_tuning",
        "popular_series_filled",
        "reconcile_popular_stored",
    ],
)
def test_no_cartesian_or_nested_loop_joins(plan, name):
    plan_text = plan(name)
    assert "CartesianProduct" not in plan_text and "NestedLoopJoin" not in plan_text

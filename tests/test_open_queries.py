"""Tests for built-in queries with no exact SQL equivalent: approximations, models and implementation-defined output."""

import json
from collections import Counter, defaultdict
from statistics import mean

import pytest

from logweir.plans import catalogue, sql
from logweir.plans.topics import READ_JSON_TOPIC_SQL
from tests.comparing import assert_same_rows, open_duckdb_dataset

NON_NULL_FILTER = " AND ".join(
    f"{name} IS NOT NULL"
    for name in ("ts_ms", "http_method", "http_code", "user_agent")
)
REQUESTS_PER_WINDOW_SQL = f"SELECT {sql.WINDOW_END}, count(*) FROM access_events WHERE ts_ms IS NOT NULL GROUP BY ALL"


@pytest.fixture
def query(spark, data_dir):
    return lambda name: catalogue()[name](spark, str(data_dir / "sf0.01"))


@pytest.fixture
def exact(data_dir):
    return (
        lambda statement: open_duckdb_dataset(data_dir / "sf0.01")
        .sql(statement)
        .fetchall()
    )


def close(estimate: int, expected: int) -> bool:
    return abs(estimate - expected) <= max(2, 0.05 * expected)


def test_relay_preserves_envelopes_and_balances_partitions(query, data_dir):
    relayed_df = query("relay_envelopes")
    assert_same_rows(
        relayed_df.drop("out_partition"),
        open_duckdb_dataset(data_dir / "sf0.01").sql(READ_JSON_TOPIC_SQL),
    )
    partition_sizes = Counter(row.out_partition for row in relayed_df.collect())
    assert set(partition_sizes) == {0, 1, 2}
    assert all(
        0.25 <= size / partition_sizes.total() <= 0.42
        for size in partition_sizes.values()
    )


def test_published_charts_contain_all_stored_points_by_hour(query, exact):
    points_sql = sql.chart_points(
        *map(sql.stored, ("popular", "latency", "malicious")), {"malicious": "requests"}
    )
    expected = exact(
        f"SELECT chart, {sql.period_start('window_end_ms', 3_600_000)}, series, x, y FROM {points_sql}"
    )
    responses = query("publish_chart_answers").collect()
    actual = []
    for row in responses:
        series = json.loads(row.answer)
        assert (row.series_count, row.point_count) == (
            len(series),
            sum(map(len, series.values())),
        )
        actual += [
            (row.chart, row.start_ms, name, point["x"], point["y"])
            for name in series
            for point in series[name]
        ]
    assert Counter(actual) == Counter(expected)
    assert len(responses) == 3 * (len({start_ms for _, start_ms, *_ in expected}) + 1)


def test_visitors_per_window(query, exact):
    expected_rows = exact(
        REQUESTS_PER_WINDOW_SQL.replace("count(*)", "count(*), count(DISTINCT ip)")
    )
    for actual, expected in zip(
        sorted(query("approx_visitors_stream").collect()),
        sorted(expected_rows),
        strict=True,
    ):
        assert actual[:2] == expected[:2] and close(actual.visitors, expected[2])


def test_visitors_per_section(query, exact):
    expected_rows = exact(f"""
        SELECT {sql.section()}, count(DISTINCT {sql.HOUR_START}), count(DISTINCT ip) FROM access_events
        WHERE ip IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL""")
    for actual, expected in zip(
        sorted(query("visitor_summaries_merge").collect()),
        sorted(expected_rows),
        strict=True,
    ):
        assert actual[:2] == expected[:2] and close(actual.visitors, expected[2])


def test_heavy_paths(query, exact):
    exact_counts = Counter(
        dict(exact("SELECT url_path, count(url_path) FROM access_events GROUP BY ALL"))
    )
    total = exact_counts.total()
    actual = query("heavy_paths_stream").collect()
    assert {path for path, hits in exact_counts.items() if hits >= total / 200} <= {
        row.url_path for row in actual
    }
    for path, hits, total_requests in actual:
        assert (
            exact_counts[path] >= total / 250
            and abs(hits - exact_counts[path]) <= total / 1000
            and total_requests == total
        )


@pytest.mark.parametrize("name", ["train_tree_job", "train_tree"])
def test_trained_trees(query, exact, name):
    predictions = query(name).collect()
    assert [(len(predictions),)] == exact(
        f"SELECT count(*) FROM labelled_requests WHERE {NON_NULL_FILTER}"
    )
    test_rows = [row for row in predictions if row.is_test]
    assert abs(len(test_rows) - len(predictions) / 10) <= 1.5 * len(predictions) ** 0.5
    accuracy = mean(row.prediction == row.malicious for row in test_rows)
    assert accuracy >= 0.92
    assert {(row.positives, row.accuracy) for row in predictions} == {
        (sum(row.prediction for row in test_rows), accuracy)
    }
    labels_by_probability = defaultdict(list)
    for row in predictions:
        assert row.prediction == (row.probability > 0.5)
        if not row.is_test:
            labels_by_probability[row.probability].append(row.malicious)
    assert all(
        probability == pytest.approx(mean(labels))
        for probability, labels in labels_by_probability.items()
    )


def test_persisted_model_class_counts_match_training_data(query, exact):
    class_counts = query("persist_model").groupBy().sum("count0", "count1").first()
    assert [class_counts] == exact(
        f"SELECT sum(1 - malicious), sum(malicious) FROM labelled_requests WHERE {NON_NULL_FILTER}"
    )


def test_depth_search(query, exact):
    trials = query("tree_depth_search").collect()
    ((total,),) = exact(
        f"SELECT count(*) FROM labelled_requests WHERE {NON_NULL_FILTER}"
    )
    assert sorted(trial[:2] for trial in trials) == [
        (depth, fold) for depth in (2, 5, 15) for fold in range(3)
    ]
    assert sum(trial.test_rows for trial in trials) == 3 * total
    assert all(0.28 <= trial.test_rows / total <= 0.39 for trial in trials)
    mean_accuracy = {
        depth: mean(trial.accuracy for trial in trials if trial.max_depth == depth)
        for depth in (2, 5, 15)
    }
    assert [trial.max_depth for trial in trials if trial.is_best] == [
        max(mean_accuracy, key=mean_accuracy.get)
    ] * 3
    assert max(mean_accuracy.values()) >= 0.94


def test_time_holdout(query, exact):
    trials = {
        trial.feature_set: trial for trial in query("tree_time_holdout").collect()
    }
    (expected,) = exact(
        f"""
        SELECT count(*) FILTER (NOT later), count(*) FILTER (later), avg(1 - malicious) FILTER (later)
        FROM (SELECT *, ts_ms >= 1741568400000 AS later FROM labelled_requests WHERE {NON_NULL_FILTER})"""
    )
    assert (
        trials["with_time"][1:4]
        == trials["without_time"][1:4]
        == pytest.approx(expected)
    )
    assert trials["without_time"].accuracy >= 0.91


def test_classifiers_are_compared_on_same_test_set(query, exact):
    models = {row.model: row for row in query("compare_bayes_variants").collect()}
    ((test_rows, baseline),) = exact(
        f"SELECT count(*), avg(1 - malicious) FROM labelled_requests WHERE {NON_NULL_FILTER} AND {sql.is_test()}"
    )
    assert set(models) == {
        "gaussian",
        "multinomial",
        "bernoulli",
        "complement",
        "categorical",
        "tree",
    }
    assert {row.test_rows for row in models.values()} == {test_rows}
    assert all(row.accuracy > baseline for row in models.values())


@pytest.mark.parametrize("name", ["dump_to_live_scores", "rolling_retrain_stream"])
def test_weak_label_model_flag_count_approximates_risky_request_count(
    query, exact, name
):
    windows = query(name).collect()
    assert sorted(window[:2] for window in windows) == sorted(
        exact(REQUESTS_PER_WINDOW_SQL)
    )
    ((risky_count,),) = exact(
        f"SELECT count(ts_ms) FROM access_events WHERE {sql.risk()} > 1"
    )
    assert (
        0.8 * risky_count
        <= sum(window.flagged for window in windows)
        <= 1.1 * risky_count
    )

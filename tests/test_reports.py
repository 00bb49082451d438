import json
import random
import re
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql.functions import col, timestamp_seconds

from logweir.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, window_key_columns
from logweir.jobs.maintenance import publish_chart_answers
from logweir.operators import monitoring, popularity, series, sessions, sketches
from logweir.operators.frames import with_running_aggregates
from logweir.operators.skew import find_hot_keys, join_lookup_table, salted_join
from logweir.session import create_small_dataframe
from logweir.sources.results import LATENCY, MALICIOUS, POPULAR
from logweir.sources.versions import save_table
from logweir.streaming.event_time import with_event_time
from tests.builders import T0, access_frame, request, rows


@pytest.mark.parametrize(
    ("aggregate", "fold"), [("sum", int.__add__), ("min", min), ("max", max)]
)
def test_running_aggregates_accumulate_across_blocks(spark, aggregate, fold):
    rng = random.Random(3)
    points = [
        (position, rng.randrange(-50, 50))
        for position in sorted(rng.sample(range(-500, 500), 60))
    ]
    result_df = with_running_aggregates(
        create_small_dataframe(spark, points, "at int, value int"),
        [],
        col("at"),
        40,
        before=(aggregate, "value"),
    )
    *prefix_aggregates, overall = None, *accumulate(
        (value for _, value in points), fold
    )
    assert [row[2:] for row in rows(result_df)] == [
        (prefix, overall) for prefix in prefix_aggregates
    ]


def test_skew_joins_match_standard_join(spark):
    left_df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    right_df = spark.range(0, 900, 7).selectExpr("id AS key", "-id AS value")
    expected = rows(left_df.join(right_df, "key", "left"))
    hot_keys = find_hot_keys(left_df, "key")
    assert hot_keys == [7] and find_hot_keys(right_df, "key") == []
    assert rows(salted_join(left_df, right_df, "key", hot_keys, how="left")) == expected
    assert rows(salted_join(left_df, right_df, "key", how="left")) == expected
    assert rows(join_lookup_table(left_df, right_df, "key", 129)) == expected
    assert (
        rows(join_lookup_table(left_df, right_df, "key", 129, max_broadcast=10))
        == expected
    )


def test_inactivity_equal_to_gap_does_not_end_session(spark):
    gap_ms = 30 * MINUTE_MS
    session_events = [
        request(at=-1, url_path=None),
        request(at=-1, url_path="/second", http_code=500),
        request(at=gap_ms - 1),
        request(at=2 * gap_ms - 1, url_path="/last", http_code=None),
    ]
    other_events = [request(at=3 * gap_ms), request(at=None), request(ip=None)]
    assert rows(
        sessions.visitor_sessions(
            access_frame(spark, session_events + other_events)
        ).drop("ip")
    ) == [
        (T0 - 1, T0 + 2 * gap_ms - 1, 4, 1, None, "/last"),
        (T0 + 3 * gap_ms, T0 + 3 * gap_ms, 1, 0, "/a", "/a"),
    ]


def test_each_request_counts_in_four_sliding_windows(spark):
    counts_df = popularity.sliding_popularity(
        with_event_time(access_frame(spark, [request(at=0)]))
    )
    assert rows(counts_df) == [("a", T0 + step * 15_000, 1) for step in range(1, 5)]


def test_window_ending_at_midnight_rolls_up_into_previous_day(spark):
    stored_df = create_small_dataframe(
        spark,
        [("a", T0 - 15_000, 2), ("a", T0, 3), ("a", T0 + 15_000, None)],
        POPULAR.schema,
    )
    daily_df = (
        popularity.popular_rollups(stored_df)
        .filter("grain = 'day'")
        .drop("grain", "site_section")
    )
    assert rows(daily_df) == [(T0 - DAY_MS, 2, 5, 3), (T0, 1, None, None)]


def test_reconciliation_reports_equal_differing_extra_and_missing_rows(spark):
    stored_rows = [
        ("equal", T0, 1),
        ("differs", T0, None),
        ("extra", T0, None),
        ("outside", T0 - 15_000, 1),
    ]
    events = [
        request(at=-1, url_path=f"/{name}") for name in ("equal", "differs", "missing")
    ]
    reconciled_df = popularity.reconcile_popular(
        create_small_dataframe(spark, stored_rows, POPULAR.schema),
        access_frame(spark, events),
    )
    expected = [(name, name) for name in ("differs", "equal", "extra", "missing")]
    assert rows(reconciled_df, "site_section", "verdict") == expected


def test_series_have_inclusive_bounds_and_are_sorted_by_time(spark):
    stored_df = create_small_dataframe(
        spark,
        [(None, T0 + step * 15_000, step, None) for step in (3, 2, 0, 1)],
        MALICIOUS.schema,
    )
    bounds = T0 + 15_000, T0 + 30_000
    points = series.malicious_series(stored_df, *bounds).collect()
    assert points == [
        ("malicious", T0 / 1000 + 15, 1.0),
        ("malicious", T0 / 1000 + 30, 2.0),
    ]
    assert rows(series.malicious_series(stored_df, *bounds, value="flagged"), "y") == [
        (None,),
        (None,),
    ]
    assert series.malicious_series(stored_df, -(2**70), 2**70).count() == 4


def test_time_range_filter_prunes_date_partitions(spark, work, capsys):
    windows_df = spark.range(T0 - DAY_MS, T0 + 2 * DAY_MS, DAY_MS).select(
        *window_key_columns(col("id"))
    )
    filtered_df = series.filter_time_range(
        save_table(windows_df, work, "window_date"),
        T0 - 1,
        T0,
        date_column="window_date",
    )
    filtered_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*>= 2024-01-09.*<= 2024-01-10", capsys.readouterr().out
    )
    assert rows(filtered_df, "window_end_ms") == [(T0,)]


@pytest.mark.parametrize("bound", ["0 OR true", 1.0, True, None])
def test_time_range_rejects_non_integer_bounds(spark, bound):
    with pytest.raises(TypeError, match="whole epoch milliseconds"):
        series.popular_series(
            create_small_dataframe(spark, [], POPULAR.schema), 0, bound
        )


def test_empty_range_still_includes_fixed_series(spark):
    tables = [
        create_small_dataframe(spark, [], table_spec.schema)
        for table_spec in (POPULAR, LATENCY, MALICIOUS)
    ]
    response_df = series.build_dashboard_response(*tables, {"now": (T0, T0)})
    assert rows(response_df, "series", "points") == [
        (name, []) for name in ("avg", "malicious", "max", "min")
    ]
    assert series.build_dashboard_response(*tables, {"ever": (0, T0)}).count() == 4


def test_publishes_one_json_object_per_chart_and_range(spark, work):
    tables = [
        create_small_dataframe(
            spark,
            [('"a"', T0 + 15_000, None), ('"a"', T0, 2), ("", T0, 1)],
            POPULAR.schema,
        ),
        create_small_dataframe(
            spark, [(None, T0 + HOUR_MS, None, 9, float("nan"))], LATENCY.schema
        ),
        create_small_dataframe(spark, [], MALICIOUS.schema),
    ]
    publish_chart_answers(tables, work, [(0, T0)], HOUR_MS)

    def read_response(chart: str, start_ms: int) -> dict:
        (path,) = Path(work.path).glob(f"*/chart={chart}/start_ms={start_ms}/*/part-*")
        return json.loads(path.read_text())

    x = T0 / 1000
    assert len(list(Path(work.path).rglob("part-*"))) == 9
    assert read_response("popular", T0) == {
        "": [{"x": x, "y": 1}],
        '"a"': [{"x": x, "y": 2}, {"x": x + 15, "y": None}],
    }
    assert read_response("popular", 0)['"a"'] == [{"x": x, "y": 2}]
    assert (read_response("popular", T0 + HOUR_MS), read_response("malicious", T0)) == (
        {},
        {"malicious": []},
    )
    values = {"min": None, "max": 9, "avg": None}
    assert read_response("latency", T0 + HOUR_MS) == {
        name: [{"x": x + 3600, "y": y}] for name, y in values.items()
    }
    with pytest.raises(TypeError):
        publish_chart_answers(tables, work, [(0, 1.5)])


def test_top_series_zero_fill_missing_windows_in_range(spark):
    stored_df = create_small_dataframe(
        spark, [("a", T0, 1), ("b", T0, None), ("c", T0 + 15_000, 2)], POPULAR.schema
    )
    filled_df = series.filled_top_series(stored_df, T0 - 1, T0 + 29_999, sections=2)
    assert rows(filled_df) == [
        ("a", T0, 2, 1),
        ("a", T0 + 15_000, 2, 0),
        ("c", T0, 1, 0),
        ("c", T0 + 15_000, 1, 2),
    ]


def test_error_rates_include_grand_total_for_empty_input(spark):
    assert rows(monitoring.section_error_rates(access_frame(spark, []))) == [
        ("all", None, None, 0, 0, 0, None, 0)
    ]


def test_multi_day_outage_is_reported_as_single_gap(spark):
    stored_df = create_small_dataframe(
        spark,
        [("a", end_ms, None) for end_ms in (T0 - 15_000, T0, T0 + 2 * DAY_MS)],
        POPULAR.schema,
    )
    assert rows(monitoring.find_result_outages({"t": stored_df})) == [
        ("t", T0 + 15_000, T0 + 2 * DAY_MS - 15_000, 11_519)
    ]


@pytest.mark.parametrize(
    ("flagged", "expected"), [(4, []), (5, [(T0, 5, 30, 1.0, 1.0)])]
)
def test_spike_threshold_is_exclusive_and_baseline_spans_midnight(
    spark, flagged, expected
):
    baseline_rows = [
        (None, T0 - HOUR_MS + step * 15_000, None, step % 2 * 2) for step in range(30)
    ]
    other_rows = [
        (None, T0 - HOUR_MS - 15_000, None, 1_000),
        (None, T0 - 15_000, None, None),
        (None, T0, None, flagged),
    ]
    assert (
        rows(
            monitoring.detect_malicious_spikes(
                create_small_dataframe(
                    spark, baseline_rows + other_rows, MALICIOUS.schema
                )
            )
        )
        == expected
    )


def test_watermark_depends_only_on_earlier_arrivals(spark):
    arrivals = [
        (1, 20_000),
        (1, 0),
        (2, 1),
        (3, 44_999),
        (4, 2),
        (4, 16_000),
        (5, None),
    ]
    events_df = create_small_dataframe(spark, arrivals, "second int, ts_ms bigint")
    events_df = events_df.withColumn("arrived_at", timestamp_seconds("second"))
    losses_df = monitoring.watermark_losses(events_df, [0, 5, 6, 29, 30])
    assert rows(losses_df) == [
        (0, 3, 0.5, 2),
        (5, 3, 0.5, 2),
        (6, 2, 2 / 6, 2),
        (29, 1, 1 / 6, 1),
        (30, 0, 0.0, 0),
    ]


def test_visitor_estimates(spark):
    large_df = spark.range(120_000).selectExpr(
        "string(id % 50000) AS ip", f"{T0} + id * 100 AS ts_ms", "'/a' AS url_path"
    )
    (merged,) = sketches.merge_visitor_summaries(
        sketches.visitor_summaries(large_df)
    ).collect()
    assert merged == ("a", 4, pytest.approx(50_000, rel=0.03))
    small_df = access_frame(
        spark, [request(ip=None), request(at=15_000, ip=""), request(at=15_000, ip="")]
    )
    assert rows(sketches.visitors_per_window(small_df), "requests", "visitors") == [
        (1, 0),
        (2, 1),
    ]


def test_path_summaries_respect_capacity_and_error_bound(spark):
    rng, exact_counts, summary_df = random.Random(5), Counter(), None
    for batch_id in range(4):
        # The empty path is never one of a batch's top paths, but is a heavy hitter overall.
        paths = [f"/{batch_id}/{int(rng.paretovariate(0.5))}" for _ in range(500)] + [
            ""
        ] * 45
        exact_counts.update(paths)
        batch_df = create_small_dataframe(
            spark, [(path,) for path in [*paths, None]], "url_path string"
        )
        summary_df = spark.createDataFrame(
            sketches.summarise_paths(batch_df, summary_df, capacity=20).toArrow()
        )
    counters, total, max_error = summary_df.first()
    assert (
        len(counters) <= 20
        and total == exact_counts.total()
        and 0 < max_error <= total / 21
    )
    assert all(
        0 <= count - dict(counters).get(path, 0) <= max_error
        for path, count in exact_counts.items()
    )
    heavy_hitters = {
        path for path, count in exact_counts.items() if count * 15 >= total
    }
    assert "" in heavy_hitters and heavy_hitters <= {
        row.url_path for row in sketches.heavy_paths(summary_df, 15).collect()
    }

"""Compare the latency operators, which avoid materialising request/response pairs, with a brute-force pair list."""

import math
import random
import re
from collections import defaultdict
from datetime import date
from statistics import mean

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from logweir.functions.times import window_end
from logweir.operators import bounded_latency, latency
from logweir.operators.frames import cached
from logweir.operators.percentiles import latency_percentiles
from logweir.operators.skew import find_hot_keys
from logweir.session import scoped_settings
from logweir.streaming.event_time import with_event_time
from tests.builders import T0, access_frame, answer, client_frame, request, rows


def generate_events(make_event, seed: int) -> list[dict]:
    """Generate events around midnight with duplicate timestamps, null ids and timestamps, and a third on one hot id."""
    rng = random.Random(seed)
    request_ids = ["hot"] * 30 + [None, "-"] + [f"r{i}" for i in range(60)]
    offsets_ms = [
        None,
        *range(-200_000, 200_000, 5_000),
        *rng.sample(range(-200_000, 200_000), 80),
    ]
    return [
        make_event(rng.choice(request_ids), rng.choice(offsets_ms)) for _ in range(240)
    ]


REQUESTS = generate_events(request, 1)
ANSWERS = generate_events(answer, 2)

# Each tuple is (access_id, client_event_id, server timestamp, latency).
EXPECTED_PAIRS = [
    (
        access_id,
        client_id,
        access_event["ts_ms"],
        client_event["ts_ms"] - access_event["ts_ms"],
    )
    for access_id, access_event in enumerate(REQUESTS, start=1)
    for client_id, client_event in enumerate(ANSWERS, start=1)
    if access_event["request_id"] == client_event["request_id"]
    and None not in (*client_event.values(), access_event["ts_ms"])
]


def group_latencies_by_window(
    size_ms: int = 15_000, max_gap_ms: float = math.inf
) -> list[tuple[int, list[int]]]:
    windows = defaultdict(list)
    for *_, server_ms, latency_ms in EXPECTED_PAIRS:
        if abs(latency_ms) <= max_gap_ms:
            windows[(server_ms // size_ms + 1) * size_ms].append(latency_ms)
    return sorted((end, sorted(latencies)) for end, latencies in windows.items())


@pytest.fixture(scope="module")
def logs(spark):
    return access_frame(spark, REQUESTS), client_frame(spark, ANSWERS)


def test_latency_stats_match_manual_calculation(spark):
    access_df = access_frame(
        spark, list(map(request, "abcd", (-30_000, -29_000, -15_001, -1)))
    )
    client_df = client_frame(
        spark, list(map(answer, "abcd", (-29_997, -28_991, -14_996, 4)))
    )
    assert rows(latency.latency_stats(access_df, client_df)) == [
        (date(2024, 1, 9), T0 - 15_000, 3, 9, 17 / 3),
        (date(2024, 1, 10), T0, 5, 5, 5.0),
    ]
    expected_by_start = [
        (T0 - 30_000, 19731, -9, -3, -5),
        (T0 - 15_000, 19731, -5, -5, -5),
    ]
    assert (
        rows(latency.latency_stats_by_start(access_df, client_df)) == expected_by_start
    )


@pytest.mark.parametrize(
    "hot", [((), ()), (["hot"], ()), (["hot", "-"], ["hot", "r1"])]
)
def test_salting_preserves_join_results(logs, hot):
    assert (
        rows(
            latency.correlate_requests(
                *logs, None, ["access_id", "client_event_id"], *hot
            )
        )
        == EXPECTED_PAIRS
    )


def test_correlate_requests_respects_max_gap(logs):
    pairs_df = latency.correlate_requests(
        *logs, 5_000, ["access_id", "client_event_id"]
    )
    assert rows(pairs_df) == [pair for pair in EXPECTED_PAIRS if abs(pair[3]) <= 5_000]


def test_latency_stats(logs):
    expected = [
        (end, latencies[0], latencies[-1], pytest.approx(mean(latencies)))
        for end, latencies in group_latencies_by_window()
    ]
    assert rows(latency.latency_stats(*logs).drop("window_date")) == expected


@pytest.mark.parametrize(
    ("max_gap_ms", "size_ms"),
    [(60_000, 15_000), (5_000, 15_000), (0, 15_000), (20_001, 7_000)],
)
def test_bounded_latency_stats(logs, max_gap_ms, size_ms):
    events_df = with_event_time(
        latency.filter_joinable_events(latency.union_logs(*logs))
    )
    frames_df = bounded_latency.assign_frames(events_df, max_gap_ms, size_ms)
    windows_df = bounded_latency.aggregate_frame_windows(frames_df, max_gap_ms, size_ms)
    expected = [
        (end, len(latencies), sum(latencies), latencies[0], latencies[-1])
        for end, latencies in group_latencies_by_window(size_ms, max_gap_ms)
    ]
    assert expected and rows(windows_df) == expected


def test_frame_shuffle_is_preaggregated_and_excludes_derived_columns(logs, capsys):
    events_df = with_event_time(
        latency.filter_joinable_events(latency.union_logs(*logs))
    )
    bounded_latency.aggregate_frame_windows(
        bounded_latency.assign_frames(events_df)
    ).explain("formatted")
    exchange_regex = r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(frame#\w+, request_id#\w+, \d+\)"
    (shuffle_columns,) = re.findall(exchange_regex, capsys.readouterr().out)
    assert sorted(re.findall(r"(\w+)#", shuffle_columns)) == [
        "copies",
        "frame",
        "is_request",
        "request_id",
        "ts_ms",
    ]


def test_unanswered_requests_preserve_duplicates(logs):
    frames_df = bounded_latency.assign_frames(
        with_event_time(latency.filter_joinable_events(latency.union_logs(*logs))),
        1_000,
    )
    matched_ids = {
        access_id
        for access_id, *_, latency_ms in EXPECTED_PAIRS
        if abs(latency_ms) <= 1_000
    }
    unmatched = [
        (event["request_id"], event["ts_ms"])
        for n, event in enumerate(REQUESTS, start=1)
        if n not in matched_ids
    ]
    expected = sorted(event for event in unmatched if None not in event)
    assert len(set(expected)) < len(expected)
    assert rows(bounded_latency.unanswered_requests(frames_df, 1_000)) == expected


def test_unanswered_requests_scans_frames_once(logs, capsys):
    extra_columns = ["access_id", "url_path"]
    events_df = with_event_time(
        latency.filter_joinable_events(latency.union_logs(*logs, extra_columns))
    )
    bounded_latency.unanswered_requests(
        bounded_latency.assign_frames(events_df, keep=extra_columns)
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "Join" not in plan and plan.count("Expand") == 1 and plan.count("Exchange") == 2
    )


@pytest.mark.parametrize(
    "max_partners", [1_000, 10, 0], ids=["no id crowded", "one", "all"]
)
def test_percentiles(logs, max_partners):
    access_df = logs[0].withColumn("end", window_end(col("ts_ms"), 60_000))
    percentiles = (1, 50, 99, 100)
    expected = [
        (
            end,
            len(latencies),
            *(latencies[math.ceil(p * len(latencies) / 100) - 1] for p in percentiles),
        )
        for end, latencies in group_latencies_by_window(60_000)
    ]
    assert (
        rows(
            latency_percentiles(access_df, logs[1], ["end"], percentiles, max_partners)
        )
        == expected
    )


def test_skewed_client_key_is_spread_across_partitions(spark, capsys):
    access_df = spark.range(2_000).selectExpr(
        "string(id) AS request_id", f"{T0} AS ts_ms", "0 AS everything"
    )
    client_df = spark.range(3_000).selectExpr(
        "string(IF(id % 3 = 0, 0, id)) AS request_id", f"{T0} + id AS ts_ms"
    )
    pairs_df = latency.correlate_requests(
        access_df, client_df, hot_client=find_hot_keys(client_df, "request_id")
    )
    with scoped_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        latency_rows = pairs_df.select("latency_ms", spark_partition_id()).collect()
    assert (
        len(
            {
                partition_id
                for latency_ms, partition_id in latency_rows
                if latency_ms % 3 == 0
            }
        )
        == 3
    )
    median_df = latency_percentiles(access_df, client_df, ["everything"], [50])
    assert rows(median_df) == [
        (
            0,
            len(latency_rows),
            sorted(latency_rows)[math.ceil(len(latency_rows) / 2) - 1][0],
        )
    ]
    median_df.explain()
    assert "_right_part" in capsys.readouterr().out


def test_slowest_requests(logs):
    by_latency = sorted(EXPECTED_PAIRS, key=lambda pair: (-pair[3], pair))
    slowest_per_hour = [
        [pair for pair in by_latency if (pair[2] >= T0) == after_midnight][:7]
        for after_midnight in (False, True)
    ]
    actual = rows(latency.slowest_requests(*logs, k=7))
    assert [row[2:5] for row in actual] == [
        (pair[0], pair[1], pair[3]) for pairs in slowest_per_hour for pair in pairs
    ]


def test_hot_key_with_ten_billion_pairs_avoids_join_explosion(spark):
    access_df = spark.range(100_000).selectExpr(
        "'hot' AS request_id", f"{T0} + id % 10000 AS ts_ms"
    )
    client_df = access_df.withColumn("ts_ms", col("ts_ms") + 300)
    assert rows(
        latency.latency_stats(access_df, client_df), "min_ms", "max_ms", "avg_ms"
    ) == [(-9_699, 10_299, 300.0)]
    assert rows(bounded_latency.latency_incidents(access_df, client_df)) == [
        (T0, T0 + 15_000, 10**10, 300.0, 10_299)
    ]


@pytest.mark.parametrize("other_ids", [6, 600_000])
def test_partial_aggregation_bounds_memory_and_emits_one_row_for_hot_key(
    spark, held_bytes, other_ids
):
    request_id_expr = (
        f"IF(id % 3 = 0, 'hot', md5(string(id % {other_ids}))) AS request_id"
    )
    events_df = spark.range(0, 700_000, 1, 1).selectExpr(
        request_id_expr, f"{T0} + id AS ts_ms"
    )
    agg_exprs = (
        "sum(events)",
        "sum(sum_ms)",
        "min(first_ms)",
        "max(last_ms)",
        "count(*) AS summaries",
    )
    merged_df = (
        latency.summarise_per_partition(events_df, ["request_id"])
        .groupBy("request_id")
        .agg(*map(expr, agg_exprs))
    )
    with cached(merged_df):
        actual_df = merged_df.drop("summaries")
        expected_df = latency.summarise_times(events_df, ["request_id"])
        assert (
            rows(actual_df.exceptAll(expected_df))
            == rows(expected_df.exceptAll(actual_df))
            == []
        )
        assert max(held_bytes.value) < 12 << 20
        assert rows(merged_df.filter("request_id = 'hot'"), "summaries") == [(1,)]


def test_incidents_span_midnight_and_split_on_low_latency_or_empty_windows(spark):
    latencies = {
        -30_000: 201,
        -15_000: 500,
        0: 301,
        15_000: 200,
        30_000: 400,
        60_000: 60_000,
        75_000: 60_001,
    }
    access_df = access_frame(
        spark, [request(str(offset_ms), offset_ms) for offset_ms in latencies]
    )
    client_df = client_frame(
        spark,
        [
            answer(str(offset_ms), offset_ms + latency_ms)
            for offset_ms, latency_ms in latencies.items()
        ],
    )
    assert rows(bounded_latency.latency_incidents(access_df, client_df)) == [
        (T0 - 30_000, T0 + 15_000, 3, 334.0, 500),
        (T0 + 30_000, T0 + 45_000, 1, 400.0, 400),
        (T0 + 60_000, T0 + 75_000, 1, 60_000.0, 60_000),
    ]

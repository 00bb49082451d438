"""Tests for reports against hand-computed results on small inputs, covering ties, nulls and boundary values."""

from logweir.detection import evaluation, reports
from logweir.detection.scoring import score_requests
from logweir.functions.times import HOUR_MS, MINUTE_MS
from logweir.operators import bounded_latency, latency, monitoring, popularity
from logweir.session import create_small_dataframe
from logweir.sources.topics import get_earliest_records
from tests.builders import (
    TRUSTED_USER_AGENT,
    SMALL_TREE,
    T0,
    access_frame,
    make_access_line,
    answer,
    client_frame,
    make_client_line,
    request,
    rows,
    make_samples_df,
)


def test_top_sections_break_ties_by_byte_order_and_compute_share_of_window_total(spark):
    events = [request(url_path=path) for path in ("/é", "/b", "/b/c", "/Z", None)]
    result_df = popularity.top_sections_per_window(
        access_frame(spark, [*events, request(at=15_000), request(at=None)])
    )
    first_window_rows = [
        (T0 + 15_000, *row)
        for row in ((1, "b", 2, 0.4), (2, "Z", 1, 0.2), (3, "default", 1, 0.2))
    ]
    assert rows(result_df) == [*first_window_rows, (T0 + 30_000, 1, "a", 1, 1.0)]


def test_top_pages_ignore_query_strings_and_null_visitor_ips(spark):
    visits = [
        ("/a/x?1", "one"),
        ("/a/x?2", "one"),
        ("/a/z", "one"),
        ("/a/Y", None),
        ("/?/a", "two"),
        (None, "two"),
    ]
    events_df = access_frame(
        spark, [request(at=None, url_path=path, ip=ip) for path, ip in visits]
    )
    expected = [
        ("a", 1, "/a/x", 2, 1),
        ("a", 2, "/a/Y", 1, 0),
        ("default", 1, "/", 1, 1),
    ]
    assert rows(popularity.top_pages_per_section(events_df, k=2)) == expected


def test_trends_compare_with_immediately_preceding_period(spark):
    period = 5 * MINUTE_MS
    visits = [
        ("/a", period - 1),
        ("/b", 0),
        ("/a", period),
        ("/b", period),
        ("/b", period),
        ("/b", 3 * period),
    ]
    events_df = access_frame(
        spark,
        [
            request(at=None),
            *(request(at=offset_ms, url_path=path) for path, offset_ms in visits),
        ],
    )
    expected = [
        (T0, 1, "a", 1, 0),
        (T0, 2, "b", 1, 0),
        (T0 + period, 1, "b", 2, 1),
        (T0 + 3 * period, 1, "b", 1, 0),
    ]
    assert rows(popularity.trending_sections(events_df)) == expected


def test_traffic_sources_normalize_scheme_port_and_case(spark):
    referers = [
        "http://Forum.Example:8080/t/41",
        "forum.example?x",
        "-",
        None,
        "",
        "É.example:",
        "a:1:2#",
        "x-y://z",
    ]
    events = [
        request(referer=referer, ip=referer and "192.0.2.1") for referer in referers
    ]
    hosts = [
        ("", 3, 2),
        ("a:1", 1, 1),
        ("forum.example", 2, 1),
        ("x-y:", 1, 1),
        ("É.example:", 1, 1),
    ]
    expected = [
        *(("a", *host, host[1] / 8) for host in hosts),
        ("default", "", 1, 0, 1.0),
    ]
    assert (
        rows(popularity.traffic_sources(access_frame(spark, [*events, {}]))) == expected
    )


def test_match_coverage_counts_each_row_once_in_its_own_window(spark):
    access_df = access_frame(
        spark, [request("a"), request("b"), request(None), request("c", None)]
    )
    client_events = [
        answer("a", 15_000),
        answer("a", 15_001),
        answer("b", None),
        answer(None, 0),
        answer("c", 15_000),
    ]
    expected = [(T0 + 15_000, 3, 1, 1, 0), (T0 + 30_000, 0, 0, 3, 2)]
    assert (
        rows(latency.match_coverage(access_df, client_frame(spark, client_events)))
        == expected
    )


def test_repeated_ids_distinguish_retries_from_redeliveries(spark):
    requests = [
        ("retry", 0),
        ("retry", 1),
        ("-", 0),
        ("-", 0),
        ("once", 0),
        ("once", None),
        (None, 0),
        (None, 0),
    ]
    client_df = client_frame(
        spark,
        [
            answer(request_id, 5)
            for request_id in ("retry", "retry", "retry", "echo", "echo", "once")
        ],
    )
    result_df = latency.repeated_request_ids(
        access_frame(spark, [request(*event) for event in requests]), client_df
    )
    assert rows(result_df) == [
        ("-", 2, 0, 0, 1),
        ("echo", 0, 2, 0, 0),
        ("retry", 2, 3, 6, 2),
    ]


def test_latency_by_load_counts_all_requests_and_joins_within_one_minute(spark):
    requests = [
        request("a"),
        request("b"),
        request(None),
        request("c", 15_000),
        request("d", None),
    ]
    client_events = [
        answer("a", 60_000),
        answer("a", -60_000),
        answer("a", 30),
        answer("b", 60_001),
    ]
    result_df = bounded_latency.latency_by_load(
        access_frame(spark, requests), client_frame(spark, client_events)
    )
    assert rows(result_df) == [(1, 1, 1, 0, None), (2, 1, 3, 3, 10.0)]


def test_section_health_counts_request_with_multiple_matches_once(spark):
    requests = [
        request("a", HOUR_MS - 1, http_code=404),
        request(None, http_code=None),
        request("b", HOUR_MS),
    ]
    client_df = client_frame(
        spark, [answer("a", HOUR_MS - 3), answer("a", HOUR_MS + 7), answer("b", None)]
    )
    result_df = monitoring.section_health(
        access_frame(spark, [*requests, request("a", None)]), client_df, SMALL_TREE
    )
    assert rows(result_df) == [
        ("a", T0, 2, 1, 2, 3.0, 8),
        ("a", T0 + HOUR_MS, 1, 0, 0, None, None),
    ]


def test_shipping_lag_equal_to_allowed_delay_is_not_late(spark):
    envelopes = [
        ("web", "2024-01-10T00:00:30.000Z", make_access_line("a")),
        ("web", "2024-01-10T00:00:30.001Z", make_client_line("a")),
        ("web", "2024-01-10T00:00:00.000Z", make_access_line("a", 1)),
        ("web", "2024-01-10T00:00:30Z", make_access_line("a")),
        ("Web", "2024-01-10T00:00:30.000Z", "junk"),
        (None, "2024-01-10T00:00:30.000Z", make_access_line("a")),
    ]
    envelopes_df = create_small_dataframe(
        spark, envelopes, "host_name string, shipped_at string, message string"
    )
    assert rows(monitoring.shipping_lag_by_host(envelopes_df)) == [
        ("web", 3, 20_000.0, 30_001, 1)
    ]


def test_flagged_share_excludes_unscored_requests(spark):
    events = [request(http_code=code) for code in (403, 404, None)] + [request(at=None)]
    events += [request(http_code=404, user_agent=agent) for agent in (None, "Wget")]
    result_df = reports.compare_rule_and_tree(
        score_requests(access_frame(spark, events), SMALL_TREE), TRUSTED_USER_AGENT
    )
    assert rows(result_df) == [
        (T0, 0, 1, 0, 1, None),
        (T0, 5, 2, 1, 0, 0.5),
        (T0, 6, 2, 1, 1, 1.0),
    ]


def test_source_summary_details_use_only_flagged_requests(spark):
    flagged = [
        ("one", 5, "/x", "b"),
        ("one", 9, "/x", "a"),
        ("two", None, None, "c"),
        (None, 0, "/x", "a"),
    ]
    events = [
        request(at=offset_ms, ip=ip, url_path=path, user_agent=agent, http_code=404)
        for ip, offset_ms, path, agent in flagged
    ]
    events += [request(ip="one"), request(ip="one"), request(ip="benign")]
    result_df = reports.summarize_flagged_sources(
        score_requests(access_frame(spark, events), SMALL_TREE)
    )
    assert rows(result_df) == [
        ("one", 4, 2, 0.5, T0 + 5, T0 + 9, 1, "a"),
        ("two", 1, 1, 1.0, None, None, 0, "c"),
    ]


def test_prefix_collisions_use_byte_length_and_report_most_frequent_value(spark):
    method_agent_pairs = [
        ("GET", "éab"),
        ("GETS", "éac"),
        ("GETS", ""),
        ("get", ""),
        (None, None),
    ]
    events_df = access_frame(
        spark,
        [
            request(http_method=method, user_agent=agent)
            for method, agent in method_agent_pairs
        ],
    )
    expected = [
        ("http_method", 3, 0x474554, 2, 3, "GETS"),
        ("user_agent", 3, 0xC3A961, 2, 2, "éab"),
    ]
    assert rows(reports.prefix_code_collisions(events_df)) == expected


def test_feature_drift_is_total_variation_distance(spark):
    training_df = make_samples_df(
        spark, [request(http_code=code) for code in (200, 200, 200, 404, None)]
    )
    live_df = access_frame(spark, [request(http_code=code) for code in (200, 500)])
    actual = rows(
        reports.feature_drift(training_df, live_df, ["http_code"]).drop("feature")
    )
    assert actual == [
        (200, 0.75, 0.5, 0.5),
        (404, 0.25, 0.0, 0.5),
        (500, 0.0, 0.5, 0.5),
    ]


def test_leaf_probability_equal_to_threshold_is_not_flagged(spark):
    labelled_codes = [(200, 1), (403, 0), (404, 1), (None, 1)]
    samples_df = make_samples_df(
        spark,
        [request(http_code=code, malicious=label) for code, label in labelled_codes],
    )
    sweep = {
        row[0]: row[1:]
        for row in rows(evaluation.threshold_sweep(samples_df, SMALL_TREE))
    }
    assert list(sweep) == list(range(0, 101, 5))
    assert sweep[0] == sweep[45] == (2, 1, 0.5, 0.5, 1.0)
    assert sweep[50] == sweep[70] == (1, 1, 1.0, 0.5, 0.0)
    assert sweep[75] == sweep[100] == (0, 0, None, 0.0, 0.0)


def test_earliest_records_break_arrival_time_ties_by_id(spark):
    records = [
        ("a", 5, 3, "same"),
        ("a", 5, 2, None),
        ("a", 1, 9, "same"),
        ("b", 7, 4, "{"),
    ]
    records_df = create_small_dataframe(
        spark, records, "topic string, arrived_at int, record_id bigint, payload string"
    )
    actual = rows(
        get_earliest_records(records_df, 2), "topic", "place", "record_id", "payload"
    )
    assert actual == [("a", 1, 9, "same"), ("a", 2, 2, None), ("b", 1, 4, "{")]

"""Tests for log parsing. All log lines, including the malformed ones, are synthetic."""

import pytest
from pyspark.errors import PySparkException

from logweir.operators import parsing
from logweir.operators.frames import normalize_fields
from logweir.operators.routing import assign_routes, route_by_tag
from logweir.schemas import ACCESS, ACCESS_TEXT, CLIENT, columns
from logweir.session import create_small_dataframe
from tests.builders import T0, rows, texts

CLIENT_LINE = (
    "10.01.2024 00:00:00.003 org.example.app main INFO: user=r-1.a resource=/a?x=1"
)


def line(
    request="GET /a[0] HTTP/1.1",
    time="10/Jan/2024:01:00:00.250 +0100",
    numbers="200 17",
    tail='"" "Bot/1 (x)"',
):
    return f'2001:db8::1 - r1 [{time}] "{request}" {numbers} {tail}'


def parse_single_line(parser, spark, text, fields, **options) -> dict:
    event = parser(texts(spark, [text]), **options).first()
    assert event["reason"] is None
    return {name: event[name] for name in columns(fields)}


def get_rejection_reasons(parser, spark, lines, **options) -> dict:
    return dict(
        parser(texts(spark, list(lines)), **options)
        .select("message", "reason")
        .collect()
    )


def test_parse_access_log(spark):
    event = parse_single_line(
        parsing.parse_access_log, spark, line() + " 0.013 extra", ACCESS
    )
    assert list(event.values()) == [
        "2001:db8::1",
        "r1",
        T0 + 250,
        "GET",
        "/a[0]",
        "1.1",
        200,
        17,
        "",
        "Bot/1 (x)",
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            line(request="get /é"),
            {"http_method": "get", "url_path": "/é", "http_version": None},
        ),
        (
            line(request=""),
            {"http_method": None, "url_path": None, "http_version": None},
        ),
        (
            line(request="GET /a b HTTP/1.1"),
            {"http_method": None, "url_path": None, "http_version": None},
        ),
        (line(numbers="404 -"), {"http_code": 404, "body_bytes": None}),
        (
            line(tail=r'"-" "say \"hi\" \\"'),
            {"referer": "-", "user_agent": "say \\hi\\ \\\\"},
        ),
        (line(tail='"a\nb" "c\u2028d"'), {"referer": "a\nb", "user_agent": "c\u2028d"}),
    ],
)
def test_parse_access_log_edge_cases(spark, text, expected):
    assert (
        expected.items()
        <= parse_single_line(parsing.parse_access_log, spark, text, ACCESS).items()
    )


def test_long_fields_are_not_truncated(spark):
    path, agent = "/" + "p" * 200_000, r"\x" * 100_000
    event = parse_single_line(
        parsing.parse_access_log,
        spark,
        line(f"GET {path}", tail=f'"" "{agent}"'),
        ACCESS,
    )
    assert (event["url_path"], event["user_agent"]) == (path, agent)


def test_access_log_rejection_reasons(spark):
    expected = {
        None: "blank",
        " \t": "blank",
        line()[:-1]: "layout",
        " " + line(): "layout",
        line(numbers="200 n/a"): "layout",
        line(time="yesterday", numbers="200 2147483648"): "time",
        line(numbers="200 2147483648"): "number",
        line(numbers="9999999999 -"): "number",
    }
    assert get_rejection_reasons(parsing.parse_access_log, spark, expected) == expected


def test_parse_client_log(spark):
    event = parse_single_line(
        parsing.parse_client_log,
        spark,
        CLIENT_LINE + " more",
        CLIENT,
        zone="Europe/Paris",
    )
    assert list(event.values()) == [
        T0 + 3 - 3_600_000,
        "org.example.app",
        "main",
        "INFO",
        "r-1.a",
        "/a?x=1",
    ]
    expected = {
        CLIENT_LINE.replace("main", "pool-1"): "layout",
        CLIENT_LINE.replace("=/a", "=a"): "layout",
        CLIENT_LINE.replace("10.01", "32.01"): "time",
    }
    assert get_rejection_reasons(parsing.parse_client_log, spark, expected) == expected


def test_parse_access_positional(spark):
    event = parse_single_line(
        parsing.parse_access_positional, spark, line(numbers="+200 -17"), ACCESS
    )
    assert list(event.values()) == [
        "2001:db8::1",
        "r1",
        T0 + 250,
        "GET",
        "/a0",
        "HTTP/1.1",
        200,
        -17,
        "",
        "Bot/1 (x)",
    ]
    expected = {
        None: "blank",
        line(tail='""'): "layout",
        line(time="no time"): "time",
        line(numbers="200 -"): "number",
    }
    assert (
        get_rejection_reasons(parsing.parse_access_positional, spark, expected)
        == expected
    )


def test_untyped_parsing_skips_type_validation(spark):
    text = line(time="no time", numbers="ok -")
    event = parse_single_line(
        parsing.parse_access_positional, spark, text, ACCESS_TEXT, typed=False
    )
    assert (event["time_text"], event["http_code"], event["body_bytes"]) == (
        "no time",
        "ok",
        "-",
    )


def test_parse_client_positional(spark):
    event = parse_single_line(
        parsing.parse_client_positional,
        spark,
        CLIENT_LINE.replace("main", "pool-1"),
        CLIENT,
    )
    assert list(event.values()) == [
        T0 + 3,
        "org.example.app",
        "pool-1",
        "INFO",
        "r-1.a",
        "/a?x",
    ]
    expected = {
        CLIENT_LINE.replace("=r-1.a", "="): "layout",
        CLIENT_LINE.rpartition(" ")[0]: "layout",
        CLIENT_LINE.replace(".003", ".3"): "time",
    }
    assert (
        get_rejection_reasons(parsing.parse_client_positional, spark, expected)
        == expected
    )


def test_error_policies(spark):
    lines_df = texts(spark, [line(), "junk"])
    assert parsing.parse_access_log(lines_df).count() == 2
    assert parsing.parse_access_log(lines_df, on_error="drop").count() == 1
    assert (
        parsing.parse_access_log(texts(spark, [line()]), on_error="fail").count() == 1
    )
    with pytest.raises(PySparkException, match=r"unreadable line \(layout\): junk"):
        parsing.parse_access_log(lines_df, on_error="fail").count()
    with pytest.raises(ValueError, match="on_error"):
        parsing.parse_access_log(lines_df, on_error="ignore")


def test_log_lines_are_validated_by_tag(spark):
    tagged_lines = [
        ("access", line()),
        ("client", line()),
        ("client", CLIENT_LINE),
        ("ACCESS", line()),
        ("other", ""),
    ]
    validated_df = parsing.validate_log_lines(
        create_small_dataframe(spark, tagged_lines, "log_tag string, line_text string")
    )
    expected = [
        ("ACCESS", "tag"),
        ("access", None),
        ("client", None),
        ("client", "layout"),
        ("other", "tag"),
    ]
    assert rows(validated_df, "log_tag", "reason") == expected


def test_compare_access_parsers(spark):
    expected = {
        line(): (True, True, True, False),
        line("GET /a HTTP/1.1", tail=r'"" "a\"b"'): (True, True, False, True),
        line(numbers="200 -"): (True, False, None, None),
        line()[:-1]: (False, True, None, None),
        None: (False, False, None, None),
    }
    actual = parsing.compare_access_parsers(texts(spark, list(expected))).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def test_normalize_fields_drops_before_renaming(spark):
    raw_df = create_small_dataframe(
        spark,
        [("/var/log", "/a", "x", '"Bot"')],
        "path string, request string, size string, ua string",
    )
    normalized_df = normalize_fields(
        raw_df, ["path"], {"request": "path"}, {"size": "int"}, ["ua"]
    )
    assert normalized_df.first().asDict() == {"path": "/a", "size": None, "ua": "Bot"}


def test_routing_by_tag(spark):
    tags = [["client", None, "access", "client"], ["Access"], [], None, [None]]
    envelopes_df = create_small_dataframe(
        spark, enumerate(tags), "id int, tags array<string>"
    )
    assert rows(route_by_tag(envelopes_df, "access"), "id") == [(0,)]
    expected = [
        (0, "access"),
        (0, "client"),
        *((envelope_id, "unrouted") for envelope_id in range(1, 5)),
    ]
    assert (
        rows(assign_routes(envelopes_df, ["access", "client"]), "id", "route")
        == expected
    )

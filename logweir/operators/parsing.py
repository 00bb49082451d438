"""Parse raw log lines into typed events.

Each log has two parsers. The *layout* parsers match a line against a regex for the log format and are the default.
The *positional* parsers split on spaces and select fields by index: they accept more lines, but parse some
incorrectly. ``compare_access_parsers`` shows where the two disagree.

Every parser adds its fields to the input columns, and ``on_error`` controls how malformed lines are handled:

``quarantine``  keep them with a ``reason`` (null for valid lines); their parsed fields are undefined
``drop``        filter them out
``fail``        fail the job on the first one
"""

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    format_string,
    get,
    lit,
    nullif,
    raise_error,
    split,
    split_part,
    struct,
    when,
)

from logweir.functions.text import extract_leading_groups, strict_int, without
from logweir.functions.times import ACCESS_TIME, CLIENT_TIME, parse_log_time_millis
from logweir.operators.frames import evaluate_once, normalize_fields

OnError = Literal["quarantine", "drop", "fail"]

ACCESS_TAG = "access"
CLIENT_TAG = "client"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long or malicious lines.
_QUOTED = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_REQUEST = r'"(?:(\w++) ([^\s"]++)(?: HTTP/([\d.]++))?|[^"]*+)"'

# ip ident request_id [time] "METHOD path HTTP/version" status size "referer" "agent"
_ACCESS_LAYOUT = (
    rf"(\S++) \S++ (\S++) \[([^\]]++)\] {_REQUEST} (\d++) (\d++|-) {_QUOTED} {_QUOTED}"
)
_ACCESS_GROUPS = (
    "ip",
    "request_id",
    "time_text",
    "http_method",
    "url_path",
    "http_version",
    "http_code",
    "body_bytes",
    "referer",
    "user_agent",
)

# date time logger thread LEVEL: user=request_id resource=path
_CLIENT_LAYOUT = (
    rf"({CLIENT_TIME.shape}) (\S++) (\w++) (\w++): user=([\w.-]++) resource=(/\S*+)"
)
_CLIENT_GROUPS = (
    "time_text",
    "java_file",
    "thread_name",
    "log_level",
    "request_id",
    "resource_path",
)

# Token index of each access log field after stripping quotes and brackets; tokens 3 and 4 are the timestamp.
_ACCESS_POSITIONS = {
    "ip": 0,
    "request_id": 2,
    "http_method": 5,
    "url_path": 6,
    "http_version": 7,
    "http_code": 8,
    "body_bytes": 9,
    "referer": 10,
}


def parse_access_log(
    lines: DataFrame, text: str = "message", on_error: OnError = "quarantine"
) -> DataFrame:
    """Parse access log lines in the combined log format. Text after the user agent is ignored.

    Method, path and version are null for a free-form request, and the size is null for ``-``. The reject
    reasons are ``blank``, ``layout``, ``time`` and ``number`` (32-bit overflow).
    """
    fields = _extract_groups(lines, text, _ACCESS_LAYOUT, _ACCESS_GROUPS)
    timestamped = evaluate_once(
        fields, "ts_ms", parse_log_time_millis(col("time_text"), ACCESS_TIME)
    )
    overflows = expr(
        "try_cast(http_code AS int) IS NULL OR body_bytes != '-' AND try_cast(body_bytes AS int) IS NULL"
    )
    optional = {
        name: nullif(name, lit(""))
        for name in ("http_method", "url_path", "http_version")
    }
    events = normalize_fields(
        timestamped.withColumns(
            {
                "reason": _reject_reason(text, "user_agent").when(overflows, "number"),
                **optional,
            }
        ),
        drop=["time_text"],
        cast={"http_code": "int", "body_bytes": "int"},
        unquote=["referer", "user_agent"],
    )
    return handle_rejects(events, text, on_error)


def parse_client_log(
    lines: DataFrame,
    text: str = "message",
    zone: str = "UTC",
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Parse client log lines, interpreting timestamps in ``zone``. Text after the resource is ignored.

    The reject reasons are ``blank``, ``layout`` and ``time``.
    """
    fields = _extract_groups(lines, text, _CLIENT_LAYOUT, _CLIENT_GROUPS)
    timestamped = evaluate_once(
        fields, "ts_ms", parse_log_time_millis(col("time_text"), CLIENT_TIME, zone)
    )
    events = timestamped.withColumn(
        "reason", _reject_reason(text, "resource_path")
    ).drop("time_text")
    return handle_rejects(events, text, on_error)


def parse_access_positional(
    lines: DataFrame,
    text: str = "message",
    typed: bool = True,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Parse access log lines by field position. The version keeps its ``HTTP/`` prefix and paths lose brackets.

    With ``typed=False`` all fields remain unvalidated strings, with the timestamp in ``time_text``.
    """
    tokens = col("_pieces")
    fields = (
        evaluate_once(lines, "_pieces", split(without(col(text), '"[]'), " ", 12))
        .withColumns(
            {
                name: get(tokens, position)
                for name, position in _ACCESS_POSITIONS.items()
            }
        )
        .withColumn("time_text", concat(get(tokens, 3), lit(" "), get(tokens, 4)))
        .drop("_pieces")
    )
    user_agent = when(col("referer").isNotNull(), get(split(text, '"', 7), 5))
    fields = evaluate_once(fields, "user_agent", user_agent)
    if not typed:
        return handle_rejects(
            fields.withColumn("reason", _layout_reject_reason(text, "user_agent")),
            text,
            on_error,
        )

    typed_fields = struct(
        parse_log_time_millis(col("time_text"), ACCESS_TIME).alias("ts_ms"),
        strict_int(col("http_code")).alias("http_code"),
        strict_int(col("body_bytes")).alias("body_bytes"),
    )
    has_invalid_number = col("http_code").isNull() | col("body_bytes").isNull()
    events = (
        evaluate_once(fields, "_converted", typed_fields)
        .drop("time_text", "http_code", "body_bytes")
        .select("*", "_converted.*")
        .withColumn(
            "reason",
            _reject_reason(text, "user_agent").when(has_invalid_number, "number"),
        )
        .drop("_converted")
    )
    return handle_rejects(events, text, on_error)


def parse_client_positional(
    lines: DataFrame,
    text: str = "message",
    zone: str = "UTC",
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Parse client log lines by field position. A second ``=`` truncates the id or resource."""

    def get_token(position: int) -> Column:
        return get("_pieces", position)

    def get_value(position: int) -> Column:
        return nullif(split_part(get_token(position), lit("="), lit(2)), lit(""))

    tokenized = evaluate_once(lines, "_pieces", split(text, " ", 8))
    ts_ms = parse_log_time_millis(
        concat(get_token(0), lit(" "), get_token(1)), CLIENT_TIME, zone
    )
    fields = {
        "java_file": get_token(2),
        "thread_name": get_token(3),
        "log_level": without(get_token(4), ":"),
        "request_id": get_value(5),
        "resource_path": when(get_value(5).isNotNull(), get_value(6)),
    }
    events = (
        evaluate_once(tokenized, "ts_ms", ts_ms).withColumns(fields).drop("_pieces")
    )
    return handle_rejects(
        events.withColumn("reason", _reject_reason(text, "resource_path")),
        text,
        on_error,
    )


def handle_rejects(parsed: DataFrame, text: str, on_error: OnError) -> DataFrame:
    """Apply the ``on_error`` policy to rows whose ``text`` failed to parse, marked by a non-null ``reason``."""
    is_valid = col("reason").isNull()
    if on_error == "quarantine":
        return parsed
    if on_error == "drop":
        return parsed.filter(is_valid).drop("reason")
    if on_error == "fail":
        parse_error = raise_error(
            format_string("unreadable line (%s): %s", "reason", text)
        )
        return parsed.filter(when(is_valid, True).otherwise(parse_error)).drop("reason")
    raise ValueError(f"on_error must be one of {get_args(OnError)}, not {on_error!r}")


def validate_log_lines(
    lines: DataFrame, text: str = "line_text", on_error: OnError = "quarantine"
) -> DataFrame:
    """Validate each line against the layout for its ``log_tag``. Unknown tags are rejected with reason ``tag``."""
    validated = lines.withColumn("_verdict", lit("tag"))
    for tag, parse in ((ACCESS_TAG, parse_access_log), (CLIENT_TAG, parse_client_log)):
        # Each parser receives null for the other log's lines, so both run in a single table scan.
        matches_tag = col("log_tag") == tag
        parsed = parse(
            validated.withColumn("_own_text", when(matches_tag, col(text))), "_own_text"
        )
        reason = when(matches_tag, col("reason")).otherwise(col("_verdict"))
        validated = parsed.select(*lines.columns, reason.alias("_verdict"))
    return handle_rejects(
        validated.withColumnRenamed("_verdict", "reason"), text, on_error
    )


def with_line_time(
    lines: DataFrame, text: str = "message", zone: str = "UTC"
) -> DataFrame:
    """Add ``ts_ms``: the line's timestamp if it is valid in either log format, otherwise null."""
    valid_ts_ms = when(col("reason").isNull(), col("ts_ms"))
    access_parsed = parse_access_log(lines, text).select(
        *lines.columns, valid_ts_ms.alias("_access_ms")
    )
    client_parsed = parse_client_log(access_parsed, text, zone)
    return client_parsed.select(
        *lines.columns, coalesce("_access_ms", valid_ts_ms).alias("ts_ms")
    )


def compare_access_parsers(lines: DataFrame, text: str = "message") -> DataFrame:
    """Flag which access parsers accept each line and, if both do, whether the parsed path and user agent differ."""
    layout_result = struct(col("reason").isNull().alias("ok"), "url_path", "user_agent")
    layout_parsed = parse_access_log(lines, text).select(
        *lines.columns, layout_result.alias("layout")
    )
    return parse_access_positional(layout_parsed, text).selectExpr(
        *lines.columns,
        "layout.ok AS layout_ok",
        "reason IS NULL AS position_ok",
        "IF(layout.ok AND reason IS NULL, NOT layout.url_path <=> url_path, NULL) AS path_differs",
        "IF(layout.ok AND reason IS NULL, NOT layout.user_agent <=> user_agent, NULL) AS agent_differs",
    )


def _extract_groups(
    lines: DataFrame, text: str, pattern: str, names: tuple[str, ...]
) -> DataFrame:
    """Add one string column per capture group. The last is null if and only if the line does not match."""
    matched = evaluate_once(
        lines, "_groups", extract_leading_groups(col(text), pattern, len(names))
    )
    return matched.withColumns(
        {name: get("_groups", i) for i, name in enumerate(names)}
    ).drop("_groups")


def _layout_reject_reason(text: str, last_field: str) -> Column:
    return when(
        col(last_field).isNull(),
        when(col(text).rlike(r"\S"), "layout").otherwise("blank"),
    )


def _reject_reason(text: str, last_field: str) -> Column:
    return _layout_reject_reason(text, last_field).when(col("ts_ms").isNull(), "time")

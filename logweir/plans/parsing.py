"""Queries that parse stored log lines and envelopes, and report rejected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logweir.functions import times
from logweir.jobs.ingestion import quarantine_lines
from logweir.operators import frames, parsing
from logweir.operators.routing import route_by_tag
from logweir.plans import sql
from logweir.plans.settings import CLIENT_ZONE
from logweir.schemas import ACCESS, ACCESS_TEXT, CLIENT, columns
from logweir.sources.tables import DatasetReader
from logweir.storage import create_workspace

PARSE_ACCESS_LOG_SQL = (
    f"SELECT line_id, {sql.ACCESS_COLUMNS} FROM {sql.ACCESS_LINES} WHERE ok"
)


def parse_access_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse access log lines into typed events, dropping malformed lines."""
    return parsing.parse_access_log(
        _lines(spark, sf_dir, "access"), "line_text", "drop"
    ).select("line_id", *columns(ACCESS))


PARSE_CLIENT_LOG_SQL = (
    f"SELECT line_id, {sql.CLIENT_COLUMNS} FROM {sql.CLIENT_LINES} WHERE ok"
)


def parse_client_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse client log lines into typed events, dropping malformed lines."""
    events = parsing.parse_client_log(
        _lines(spark, sf_dir, "client"), "line_text", on_error="drop"
    )
    return events.select("line_id", *columns(CLIENT))


PARSE_ACCESS_POSITIONAL_SQL = f"SELECT * FROM {sql.ACCESS_BY_POSITION}"


def parse_access_positional(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse access envelopes into typed events by field position."""
    events = parsing.parse_access_positional(
        _read_envelopes(spark, sf_dir, "access"), on_error="drop"
    )
    return events.select("envelope_id", *columns(ACCESS))


PARSE_CLIENT_POSITIONAL_SQL = f"SELECT * FROM {sql.CLIENT_BY_POSITION}"


def parse_client_positional(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse client envelopes into typed events by field position."""
    events = parsing.parse_client_positional(
        _read_envelopes(spark, sf_dir, "client"), on_error="drop"
    )
    return events.select("envelope_id", *columns(CLIENT))


NORMALIZE_FIELDS_SQL = f"""
    SELECT envelope_id, ip, request_id, http_method, url_path, http_version AS protocol,
        {sql.integer("http_code")} AS http_code, {sql.integer("body_bytes")} AS body_bytes, referer, user_agent
    FROM {sql.ACCESS_RAW_FIELDS}"""


def normalize_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast the status and size of untyped access records to integers, keeping rows where either is non-numeric."""
    records = parsing.parse_access_positional(
        _read_envelopes(spark, sf_dir, "access"), typed=False, on_error="drop"
    )
    return frames.normalize_fields(
        records.select("envelope_id", *columns(ACCESS_TEXT)),
        drop=["time_text"],
        rename={"http_version": "protocol"},
        cast={"http_code": "int", "body_bytes": "int"},
    )


LOG_TIME_MILLIS_SQL = f"SELECT envelope_id, time_text, {sql.access_time('time_text')} AS ts_ms FROM {sql.ACCESS_RAW_FIELDS}"


def log_time_millis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each access envelope's log timestamp to epoch milliseconds, or null if it is invalid."""
    records = parsing.parse_access_positional(
        _read_envelopes(spark, sf_dir, "access"), typed=False, on_error="drop"
    )
    millis = times.parse_log_time_millis(col("time_text"), times.ACCESS_TIME)
    return records.select("envelope_id", "time_text", millis.alias("ts_ms"))


# DuckDB resolves an ambiguous local time to after the DST transition, so use the offset from an hour earlier.
CLIENT_LOG_LOCAL_ZONE_SQL = f"""
    SELECT line_id, request_id, local_ms AS ts_ms, {sql.date_of("local_ms")} AS utc_date
    FROM (
        SELECT *, least(epoch_ms(timezone('{CLIENT_ZONE}', clock)),
            epoch_ms(timezone('{CLIENT_ZONE}', clock - INTERVAL 1 HOUR)) + 3600000) AS local_ms
        FROM {sql.CLIENT_LINES} WHERE ok)"""


def client_log_local_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert client log timestamps from a local time zone to epoch milliseconds and UTC dates."""
    events = parsing.parse_client_log(
        _lines(spark, sf_dir, "client"), "line_text", CLIENT_ZONE, "drop"
    )
    return events.select(
        "line_id", "request_id", "ts_ms", times.utc_date(col("ts_ms")).alias("utc_date")
    )


QUARANTINE_BAD_LINES_SQL = rf"""
    SELECT line_id, host_name, log_tag,
        CASE WHEN log_tag NOT IN ('access', 'client') THEN 'tag'
            WHEN regexp_full_match(line_text, '[\s\v]*') THEN 'blank'
            WHEN NOT has_layout THEN 'layout' WHEN ts_ms IS NULL THEN 'time' ELSE 'number' END AS reason,
        line_text
    FROM (FROM {sql.ACCESS_LINES} UNION ALL BY NAME FROM {sql.CLIENT_LINES}
        UNION ALL BY NAME FROM log_lines WHERE log_tag NOT IN ('access', 'client'))
    WHERE ok IS NOT TRUE"""


def quarantine_bad_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine lines rejected by the layout parsers, with their source and reason, for repair and replay."""
    rejects = quarantine_lines(
        DatasetReader(spark, sf_dir).read("log_lines"),
        create_workspace(spark, "quarantine"),
    )
    return rejects.select("line_id", "host_name", "log_tag", "reason", "line_text")


COMPARE_ACCESS_PARSERS_SQL = f"""
    SELECT envelope_id, l.ok AS layout_ok, p.ts_ms IS NOT NULL AS position_ok,
        if(layout_ok AND position_ok, l.url_path IS DISTINCT FROM p.url_path, NULL) AS path_differs,
        if(layout_ok AND position_ok, l.user_agent IS DISTINCT FROM p.user_agent, NULL) AS agent_differs
    FROM {sql.access_by_layout(sql.envelopes_with_tag("access"), "message")} AS l
    LEFT JOIN {sql.ACCESS_BY_POSITION} AS p USING (envelope_id)"""


def compare_access_parsers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the layout and positional access parsers, flagging mismatches to review before switching parsers."""
    messages = _read_envelopes(spark, sf_dir, "access").select("envelope_id", "message")
    return parsing.compare_access_parsers(messages).drop("message")


def _lines(spark: SparkSession, sf_dir: str, tag: str) -> DataFrame:
    return DatasetReader(spark, sf_dir).read("log_lines").filter(col("log_tag") == tag)


def _read_envelopes(spark: SparkSession, sf_dir: str, tag: str) -> DataFrame:
    return route_by_tag(DatasetReader(spark, sf_dir).read("log_envelopes"), tag)

"""Jobs that ingest log files and raw envelopes into topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logweir.functions.text import squeeze_spaces
from logweir.jobs import ingestion
from logweir.operators import routing
from logweir.operators.frames import union_by_name
from logweir.operators.records import decode_records
from logweir.plans import sql
from logweir.schemas import (
    ACCESS,
    ACCESS_TEXT,
    CLIENT,
    ENVELOPE,
    Record,
    only,
    with_ids,
)
from logweir.sources import logfiles
from logweir.sources.replay import restore_collected_logs, restore_log_files
from logweir.sources.tables import DatasetReader
from logweir.sources.topics import FolderBroker, read_json_topic, parse_json_records
from logweir.storage import Folder, create_workspace
from logweir.streaming.runs import Run

READ_LOG_LINES_SQL = "SELECT [log_tag] AS tags, line_text AS message, file_path, host_name FROM log_lines"


def read_log_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the server log files from the dataset and read them as envelopes."""
    lines = DatasetReader(spark, sf_dir).read("log_lines")
    logs = restore_collected_logs(lines, create_workspace(spark, "logs"))
    return logfiles.read_collected_logs(logs, streaming=False).drop(
        "shipped_at", "envelope_version"
    )


SHIP_RAW_LOGS_SQL = """
    SELECT log_tag AS topic, [log_tag] AS tags, '1' AS envelope_version, line_text AS message, file_path, host_name
    FROM log_lines WHERE log_tag IN ('access', 'client')"""


def ship_raw_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Wrap each log line in an envelope and publish it to the raw topic for its log type."""
    workspace = create_workspace(spark, "ship")
    logs = restore_collected_logs(
        DatasetReader(spark, sf_dir).read("log_lines"), workspace / "logs"
    )
    broker = FolderBroker(workspace / "topics")
    topics = {"access": "access", "client": "client"}
    with Run(workspace / "checkpoint") as run:
        ingestion.route_envelopes(
            run, logfiles.read_collected_logs(logs), broker, topics
        )
    return _read_topics(broker, list(topics), ENVELOPE, "topic").drop("shipped_at")


ROUTE_BY_TAG_SQL = f"""
    WITH routed AS (
        SELECT envelope_id, 'access' AS route FROM {sql.envelopes_with_tag("access")}
        UNION ALL SELECT envelope_id, 'client' FROM {sql.envelopes_with_tag("client")})
    SELECT envelope_id, coalesce(route, 'unrouted') AS route, message
    FROM log_envelopes LEFT JOIN routed USING (envelope_id)"""


def route_by_tag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route a mixed envelope stream to one topic per log type, sending unmatched envelopes to the unrouted topic."""
    workspace = create_workspace(spark, "route")
    broker = FolderBroker(workspace / "topics")
    routes = ["access", "client", routing.UNROUTED]
    envelopes = DatasetReader(spark, sf_dir).stream("log_envelopes")
    with Run(workspace / "checkpoint") as run:
        ingestion.route_envelopes(
            run, envelopes, broker, {route: route for route in routes}, ["envelope_id"]
        )
    schema = with_ids(only(ENVELOPE, ["message"]), "envelope_id")
    return _read_topics(broker, routes, schema, "route").select(
        "envelope_id", "route", "message"
    )


INGEST_ACCESS_LOG_SQL = f"SELECT {sql.ACCESS_COLUMNS} FROM {sql.ACCESS_LINES} WHERE ok"


def ingest_access_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse web-server log files into typed events and publish them."""
    workspace = create_workspace(spark, "ingest-access")
    broker = FolderBroker(workspace / "topics")
    with Run(workspace / "checkpoint") as run:
        ingestion.ingest_access_log(
            run, _read_log_files(workspace, sf_dir, "access"), broker, "access-parsed"
        )
    return read_json_topic(broker, "access-parsed", ACCESS, streaming=False)


INGEST_CLIENT_LOG_SQL = f"SELECT {sql.CLIENT_COLUMNS} FROM {sql.CLIENT_LINES} WHERE ok"


def ingest_client_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse client log files into typed events and publish them."""
    workspace = create_workspace(spark, "ingest-client")
    broker = FolderBroker(workspace / "topics")
    with Run(workspace / "checkpoint") as run:
        ingestion.ingest_client_log(
            run, _read_log_files(workspace, sf_dir, "client"), broker, "client-parsed"
        )
    return read_json_topic(broker, "client-parsed", CLIENT, streaming=False)


ACCESS_PARSER_JOB_SQL = f"SELECT * FROM {sql.ACCESS_BY_POSITION}"


def access_parser_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw access envelopes into typed events by field position and publish them."""
    return _parse_envelopes(
        spark, sf_dir, "access", ingestion.access_parser_job, ACCESS
    )


ACCESS_PARSER_UNTYPED_SQL = f"SELECT * FROM {sql.ACCESS_RAW_FIELDS}"


def access_parser_untyped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split raw access envelopes into string fields, leaving type casting to downstream consumers."""
    return _parse_envelopes(
        spark, sf_dir, "access", ingestion.access_parser_job, ACCESS_TEXT, typed=False
    )


CLIENT_PARSER_JOB_SQL = f"SELECT * FROM {sql.CLIENT_BY_POSITION}"


def client_parser_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw client envelopes into typed events by field position and publish them."""
    return _parse_envelopes(
        spark, sf_dir, "client", ingestion.client_parser_job, CLIENT
    )


_REJECTED = "(SELECT line_id, log_tag, line_text FROM {} WHERE NOT ok)"
_REPAIRED = "regexp_replace(ltrim(line_text, ' '), ' +', ' ', 'g')"

REPLAY_QUARANTINED_LINES_SQL = f"""
    SELECT line_id, log_tag, line_text, coalesce(ok, false) AS recovered, if(ok, request_id, NULL) AS request_id,
        if(ok, ts_ms, NULL) AS ts_ms, if(ok, coalesce(url_path, resource_path), NULL) AS url_path
    FROM (
        FROM {sql.access_by_layout(_REJECTED.format(sql.ACCESS_LINES), _REPAIRED)}
        UNION ALL BY NAME
        FROM {sql.client_by_layout(_REJECTED.format(sql.CLIENT_LINES), _REPAIRED)}
        UNION ALL BY NAME FROM log_lines WHERE log_tag NOT IN ('access', 'client'))"""


def replay_quarantined_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize spaces in quarantined lines, publish those that now parse, and keep the rest in quarantine."""
    workspace = create_workspace(spark, "replay-quarantine")
    quarantine = workspace / "quarantine"
    broker = FolderBroker(workspace / "topics")
    ingestion.quarantine_lines(
        DatasetReader(spark, sf_dir).read("log_lines"), quarantine
    )
    replayed_lines = ingestion.replay_quarantine(
        quarantine, broker, "access-parsed", "client-parsed", squeeze_spaces
    )
    combined_schema = (
        *only(ACCESS, ["request_id", "ts_ms", "url_path"]),
        *only(CLIENT, ["resource_path"]),
    )
    return decode_records(replayed_lines, combined_schema, "value").selectExpr(
        "line_id",
        "log_tag",
        "line_text",
        "topic IS NOT NULL AS recovered",
        "request_id",
        "ts_ms",
        "coalesce(url_path, resource_path) AS url_path",
    )


def _read_log_files(workspace: Folder, sf_dir: str, tag: str) -> DataFrame:
    lines = (
        DatasetReader(workspace.spark, sf_dir)
        .read("log_lines")
        .filter(col("log_tag") == tag)
    )
    return logfiles.read_log_lines(restore_log_files(lines, workspace / "logs"), tag)


def _parse_envelopes(
    spark: SparkSession, sf_dir: str, tag: str, job, schema: Record, **options
) -> DataFrame:
    workspace = create_workspace(spark, f"parse-{tag}")
    broker = FolderBroker(workspace / "topics")
    topic = f"{tag}-cleaned"
    envelopes = routing.route_by_tag(
        DatasetReader(spark, sf_dir).stream("log_envelopes"), tag
    )
    with Run(workspace / "checkpoint") as run:
        job(run, envelopes, broker, topic, ids=["envelope_id"], **options)
    return read_json_topic(
        broker, topic, with_ids(schema, "envelope_id"), streaming=False
    )


def _read_topics(
    broker: FolderBroker, topics: list[str], schema: Record, topic_column: str
) -> DataFrame:
    topic_dfs = (
        broker.read(topic, streaming=False).withColumn(topic_column, lit(topic))
        for topic in topics
    )
    return parse_json_records(union_by_name(*topic_dfs), schema, keep=[topic_column])

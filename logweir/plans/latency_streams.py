"""Streaming jobs that join the access and client logs."""

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs import latency
from logweir.operators.skew import find_hot_keys
from logweir.plans import sql
from logweir.plans.latency import LATENCY_STATS_BY_START_SQL
from logweir.plans.settings import MIDNIGHT, OWN_AGENT
from logweir.sources.replay import Replay
from logweir.sources.results import LATENCY, ResultTable
from logweir.sources.tables import DatasetReader
from logweir.storage import create_workspace
from logweir.streaming.runs import Run
from logweir.streaming.sinks import ParquetSink, read_batches

LATENCY_JOB_SQL = sql.upserted(sql.latency(), "latency", "window_end_ms")


def latency_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert minimum, maximum and mean latency per window into a copy of the stored latency table."""
    workspace = create_workspace(spark, "latency")
    table = ResultTable(workspace / "table", LATENCY).upsert(
        DatasetReader(spark, sf_dir).results("latency")
    )
    with Run(workspace / "checkpoint") as run:
        latency.latency_job(run, *_read_streams(spark, sf_dir), table)
    return table.read()


LATENCY_BY_START_JOB_SQL = LATENCY_STATS_BY_START_SQL


def latency_by_start_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the legacy latency report with both streams registered as temporary views."""
    workspace = create_workspace(spark, "latency-by-start")
    view_names = ("access_stream", "client_stream")
    for view_name, stream in zip(view_names, _read_streams(spark, sf_dir), strict=True):
        stream.createOrReplaceTempView(view_name)
    with Run(workspace / "checkpoint") as run:
        latency.latency_by_start_job(
            run, *map(spark.table, view_names), workspace / "windows"
        )
    return read_batches(workspace / "windows", latency.LATENCY_BY_START)


LATENCY_BOUNDED_STREAM_SQL = f"""
    SELECT {sql.WINDOW_END} AS window_end_ms, count(*) AS pairs, min(latency_ms) AS min_ms,
        max(latency_ms) AS max_ms, avg(latency_ms) AS avg_ms
    FROM {sql.pairs()} WHERE abs(latency_ms) <= 60000 GROUP BY ALL"""


def latency_bounded_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute latency per window, matching only requests and client events at most one minute apart."""
    workspace = create_workspace(spark, "bounded-latency")
    table = ResultTable(workspace / "table", latency.BOUNDED_LATENCY)
    with Run(workspace / "checkpoint") as run:
        latency.bounded_latency_job(run, *_read_streams(spark, sf_dir), table)
    return table.read()


UNANSWERED_REQUESTS_STREAM_SQL = f"""
    SELECT access_id, request_id, ts_ms, url_path FROM access_events
    WHERE user_agent = '{OWN_AGENT}' AND request_id IS NOT NULL AND ts_ms IS NOT NULL
        AND access_id NOT IN (SELECT access_id FROM {sql.pairs()} WHERE abs(latency_ms) <= 60000)"""


def unanswered_requests_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find requests from the first-party client with no matching client event within one minute."""
    workspace = create_workspace(spark, "unanswered")
    access, client = _read_streams(spark, sf_dir)
    with Run(workspace / "checkpoint") as run:
        latency.report_unmatched_requests(
            run,
            access,
            client,
            workspace / "requests",
            OWN_AGENT,
            keep=["access_id", "url_path"],
        )
    return read_batches(
        workspace / "requests",
        "access_id bigint, request_id string, ts_ms bigint, url_path string",
    )


CORRELATE_REQUESTS_SQL = f"""
    SELECT access_id, answer.client_event_id AS client_event_id, ts_ms AS timestamp_server, latency_ms,
        if(epoch_us(greatest(arrived_at, answer.arrived_at)) < {MIDNIGHT}000, 1, 2) AS run_no
    FROM {sql.pairs()}"""


def correlate_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join both streams across a restart at midnight, tagging each pair with the run that wrote it."""
    reader = DatasetReader(spark, sf_dir)
    workspace = create_workspace(spark, "pairs")
    access = reader.read("access_events").select(
        "access_id", "arrived_at", "request_id", "ts_ms"
    )
    client = reader.read("client_events").select(
        "client_event_id", "arrived_at", "request_id", "ts_ms"
    )
    replay = Replay(workspace, [MIDNIGHT], access=access, client=client)
    output = ParquetSink(workspace / "pairs")
    hot_keys = []
    for run_no, run in enumerate(replay, start=1):
        # As in production, detect hot keys from the backlog present when the job first starts.
        hot_keys = hot_keys or [
            find_hot_keys(replay.delivered(log), "request_id")
            for log in ("access", "client")
        ]
        with run:
            streams, sink = (
                replay.stream("access"),
                replay.stream("client"),
            ), output.stamped(run_no=run_no)
            latency.write_pairs(
                run, *streams, sink, None, ["access_id", "client_event_id"], *hot_keys
            )
    return output.read()


def _read_streams(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    reader = DatasetReader(spark, sf_dir)
    return reader.stream("access_events"), reader.stream("client_events")

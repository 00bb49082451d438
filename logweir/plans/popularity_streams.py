"""Streaming request count queries and their strategies for handling late events."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs import popularity
from logweir.operators.popularity import popular_pages
from logweir.operators.sketches import heavy_paths
from logweir.plans import sql
from logweir.plans.settings import HOURLY_CUTOFFS, MIDNIGHT
from logweir.sources.replay import Replay
from logweir.sources.results import POPULAR, ResultTable, upsert_sink
from logweir.sources.tables import DatasetReader
from logweir.storage import create_workspace
from logweir.streaming import event_time, runs
from logweir.streaming.runs import RunMode, Run
from logweir.streaming.sinks import ParquetSink, Sink

POPULAR_PAGES_JOB_SQL = sql.upserted(
    sql.popular(), "popular", "site_section, window_end_ms"
)


def popular_pages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert request counts per section and window into a copy of the stored popularity table."""
    reader = DatasetReader(spark, sf_dir)
    workspace = create_workspace(spark, "popular")
    table = ResultTable(workspace / "table", POPULAR).upsert(reader.results("popular"))
    with Run(workspace / "checkpoint") as run:
        popularity.popular_pages_job(run, reader.stream("access_events"), table)
    return table.read()


RUN_CHECKPOINTED_SQL = f"SELECT * FROM {sql.popular()}"


def run_checkpointed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert counts into an empty table, running twice from the same checkpoint. The second run is a no-op."""
    workspace = create_workspace(spark, "checkpointed")
    table = ResultTable(workspace / "table", POPULAR)
    counts = popular_pages(
        event_time.with_event_time(DatasetReader(spark, sf_dir).stream("access_events"))
    )
    for _ in range(2):
        runs.run_checkpointed(
            counts, upsert_sink(table), workspace / "checkpoint", None, "update"
        ).awaitTermination()
    return table.read()


WITH_EVENT_TIME_SQL = f"""
    SELECT {sql.WINDOW_END} AS window_end_ms, count(*) AS requests FROM access_events
    WHERE window_end_ms <= (SELECT max(ts_ms) - 30000 FROM access_events) GROUP BY ALL"""


def with_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process the backlog and return request counts only for windows closed by the watermark."""
    return _run_to_append_sink(
        spark, sf_dir, popularity.count_requests, RunMode.CATCH_UP
    )


SLIDING_POPULAR_STREAM_SQL = f"""
    SELECT site_section, later_ms AS window_end_ms, sum(hits)::BIGINT AS hits
    FROM (SELECT *, window_end_ms + unnest([0, 15000, 30000, 45000]) AS later_ms FROM {sql.popular()})
    GROUP BY ALL"""


def sliding_popular_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count requests per section over a one-minute window that slides every 15 seconds."""
    return _run_to_append_sink(spark, sf_dir, popularity.sliding_popular_pages)


def approx_visitors_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact request count and approximate distinct visitor count for each window."""
    return _run_to_append_sink(spark, sf_dir, popularity.count_visitors)


DROP_LATE_STREAM_SQL = f"""
    WITH events AS (SELECT ts_ms, {sql.DELIVERY_NUMBER} AS delivery FROM access_events WHERE ts_ms IS NOT NULL)
    SELECT {sql.WINDOW_END} AS window_end_ms, count(*) AS requests FROM events AS e
    WHERE ({sql.WINDOW_END} <= (SELECT max(ts_ms) - 30000 FROM events WHERE delivery < e.delivery)) IS NOT TRUE
    GROUP BY ALL"""


def drop_late_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count requests replayed in hourly batches, dropping late events whose window has closed."""
    workspace = create_workspace(spark, "drop-late")
    replay = Replay(
        workspace,
        HOURLY_CUTOFFS,
        access=_read_request_paths(spark, sf_dir).drop("url_path"),
    )
    sink = ParquetSink(workspace / "counts")
    for run in replay:
        with run:
            popularity.count_requests(run, replay.stream("access"), sink)
    return sink.read()


RESTART_OPEN_WINDOWS_SQL = f"""
    WITH events AS (
        SELECT *, epoch_us(arrived_at) < {MIDNIGHT}000 AS early FROM access_events WHERE ts_ms IS NOT NULL),
    judged AS (
        SELECT *, if({sql.WINDOW_END} <= (SELECT max(ts_ms) - 30000 FROM events WHERE early), 1, 2) AS run_no
        FROM events)
    SELECT {sql.section()} AS site_section, {sql.WINDOW_END} AS window_end_ms, count(*) AS hits, run_no
    FROM judged WHERE early OR run_no = 2 GROUP BY ALL"""


def restart_open_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop the popularity stream at midnight and resume it, tagging each result with the run that wrote it."""
    workspace = create_workspace(spark, "restart")
    replay = Replay(workspace, [MIDNIGHT], access=_read_request_paths(spark, sf_dir))
    sink = ParquetSink(workspace / "counts")
    for run_no, run in enumerate(replay, start=1):
        with run:
            popularity.write_final_popular_pages(
                run, replay.stream("access"), sink.stamped(run_no=run_no)
            )
    return sink.read()


LATE_CORRECTIONS_STREAM_SQL = f"""
    SELECT site_section, window_end_ms, sum(added)::BIGINT AS hits, arg_min(added, delivery) AS first_hits,
        count(*)::INT AS writes
    FROM (
        SELECT {sql.section()} AS site_section, {sql.WINDOW_END} AS window_end_ms, {sql.DELIVERY_NUMBER} AS delivery,
            count(*) AS added
        FROM access_events WHERE ts_ms IS NOT NULL GROUP BY ALL)
    GROUP BY ALL"""


def late_corrections_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish counts after each hourly batch and upsert corrections when late requests arrive."""
    workspace = create_workspace(spark, "corrections")
    replay = Replay(
        workspace, HOURLY_CUTOFFS, access=_read_request_paths(spark, sf_dir)
    )
    table = ResultTable(workspace / "table", popularity.CORRECTED_POPULAR)
    for run in replay:
        with run:
            popularity.upsert_popular_pages(run, replay.stream("access"), table)
    return table.read().drop("last_batch")


def heavy_paths_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy-hitter paths (at least 0.5% of requests) without keeping a counter for every path."""
    workspace = create_workspace(spark, "heavy-paths")
    with Run(workspace / "checkpoint") as run:
        popularity.track_heavy_paths(
            run,
            DatasetReader(spark, sf_dir).stream("access_events"),
            workspace / "summaries",
        )
    return heavy_paths(popularity.read_path_summary(workspace / "summaries"))


def _read_request_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    return (
        DatasetReader(spark, sf_dir)
        .read("access_events")
        .select("arrived_at", "ts_ms", "url_path")
    )


def _run_to_append_sink(
    spark: SparkSession,
    sf_dir: str,
    job: Callable[[Run, DataFrame, Sink], None],
    mode: RunMode = RunMode.DRAIN,
) -> DataFrame:
    workspace = create_workspace(spark, "windows")
    sink = ParquetSink(workspace / "windows")
    with Run(workspace / "checkpoint", mode) as run:
        job(run, DatasetReader(spark, sf_dir).stream("access_events"), sink)
    return sink.read()

"""End-to-end pipelines."""

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs import deployments
from logweir.operators.parsing import parse_access_log
from logweir.operators.popularity import popular_pages
from logweir.operators.series import chart_points
from logweir.plans import sql
from logweir.plans.settings import OWN_AGENT, TRAFFIC_RANGE
from logweir.sources.logfiles import read_collected_logs
from logweir.sources.replay import restore_collected_logs, restore_dump_files
from logweir.sources.results import MALICIOUS, ResultTable, ResultTables
from logweir.sources.tables import DatasetReader
from logweir.sources.topics import FolderBroker
from logweir.storage import create_workspace
from logweir.streaming.runs import Run

_PARSED_ACCESS = f"(FROM {sql.ACCESS_LINES} WHERE ok)"
_PARSED_CLIENT = f"(FROM {sql.CLIENT_LINES} WHERE ok)"

_TABLE_SERIES = {"requests": "requests", "flagged": "flagged"}
_CHART_SERIES = {"malicious": "requests", "flagged": "flagged"}


def _points_sql(access: str, client: str, series: dict[str, str]) -> str:
    return sql.chart_points(
        sql.popular(access), sql.latency(access, client), sql.malicious(access), series
    )


POPULAR_PAGES_FROM_LOGS_SQL = f"SELECT * FROM {sql.popular(_PARSED_ACCESS)}"


def popular_pages_from_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count requests per site section and window from raw log lines, in one pass with one shuffle."""
    lines = DatasetReader(spark, sf_dir).read("log_lines").filter("log_tag = 'access'")
    return popular_pages(parse_access_log(lines, "line_text", on_error="drop"))


LOGS_TO_RESULTS_SQL = f"""
    SELECT chart AS result_name, series, window_end_ms, y
    FROM {_points_sql(_PARSED_ACCESS, _PARSED_CLIENT, _TABLE_SERIES)}"""


def logs_to_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse access and client log files by layout, populate all three result tables and return their contents."""
    reader = DatasetReader(spark, sf_dir)
    workspace = create_workspace(spark, "logs-to-results")
    logs = restore_collected_logs(reader.read("log_lines"), workspace / "logs")
    tables = ResultTables.under(workspace / "results")
    with Run(workspace / "checkpoint") as run:
        deployments.logs_to_results(
            run, read_collected_logs(logs), workspace / "events", reader.tree(), tables
        )
    points = chart_points(*(table.read() for table in tables), _TABLE_SERIES)
    return points.selectExpr("chart AS result_name", "series", "window_end_ms", "y")


ENVELOPES_TO_SERIES_SQL = f"""
    SELECT chart, series, x, y FROM {_points_sql(sql.ACCESS_BY_POSITION, sql.CLIENT_BY_POSITION, _CHART_SERIES)}
    WHERE {sql.within("window_end_ms", TRAFFIC_RANGE)}"""


def envelopes_to_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw envelopes by field position, populate the result tables and return series for all three charts."""
    reader = DatasetReader(spark, sf_dir)
    workspace = create_workspace(spark, "envelopes-to-series")
    broker = FolderBroker(workspace / "topics")
    tables = ResultTables.under(workspace / "results")
    with Run(workspace / "checkpoint") as run:
        envelopes = reader.stream("log_envelopes")
        deployments.run_envelope_pipeline(
            run, envelopes, workspace / "events", broker, reader.tree(), tables
        )
    return chart_points(
        *(table.read(*TRAFFIC_RANGE) for table in tables), _CHART_SERIES
    ).drop("window_end_ms")


def dump_to_live_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label a dump, train and save a tree, then score the stream with it and count flagged requests per window."""
    reader = DatasetReader(spark, sf_dir)
    workspace = create_workspace(spark, "dump-to-scores")
    dump = restore_dump_files(reader.read("event_dump"), workspace / "dump")
    access = reader.stream("access_events")
    table = ResultTable(workspace / "table", MALICIOUS)
    with Run(workspace / "checkpoint") as run:
        print(
            deployments.dump_to_live_scores(
                run,
                dump,
                access,
                workspace / "training",
                table,
                OWN_AGENT,
                numbered=True,
            )
        )
    return table.read().drop("window_date")

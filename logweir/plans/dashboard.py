"""Dashboard queries served from the stored result tables."""

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.times import HOUR_MS
from logweir.jobs import maintenance
from logweir.operators import series
from logweir.plans import sql
from logweir.plans.settings import DASHBOARD_RANGE, DASHBOARD_RANGES
from logweir.sources.tables import DatasetReader
from logweir.storage import create_workspace

_IN_RANGE = sql.within("window_end_ms", DASHBOARD_RANGE)
_POINTS = sql.chart_points(
    *map(sql.stored, ("popular", "latency", "malicious")), {"malicious": "requests"}
)

FILTER_TIME_RANGE_SQL = f"FROM {sql.stored('popular')} WHERE {_IN_RANGE}"


def filter_time_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the popularity table to the dashboard time range."""
    return series.filter_time_range(
        DatasetReader(spark, sf_dir).results("popular"), *DASHBOARD_RANGE
    ).drop("window_end")


POPULAR_SERIES_SQL = (
    f"SELECT series, x, y FROM {_POINTS} WHERE chart = 'popular' AND {_IN_RANGE}"
)


def popular_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one popularity time series per site section."""
    return series.popular_series(
        DatasetReader(spark, sf_dir).results("popular"), *DASHBOARD_RANGE
    )


LATENCY_SERIES_SQL = (
    f"SELECT series, x, y FROM {_POINTS} WHERE chart = 'latency' AND {_IN_RANGE}"
)


def latency_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum, maximum and mean latency time series."""
    return series.latency_series(
        DatasetReader(spark, sf_dir).results("latency"), *DASHBOARD_RANGE
    )


MALICIOUS_SERIES_SQL = (
    f"SELECT series, x, y FROM {_POINTS} WHERE chart = 'malicious' AND {_IN_RANGE}"
)


def malicious_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the time series of scored request counts."""
    return series.malicious_series(
        DatasetReader(spark, sf_dir).results("malicious"), *DASHBOARD_RANGE
    )


DASHBOARD_RESPONSE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS range_name, chart, series,
        coalesce(list({{x: x, y: y}} ORDER BY x) FILTER (x IS NOT NULL), []) AS points
    FROM (
        FROM {_POINTS} WHERE {sql.within("window_end_ms", bounds)}
        UNION ALL BY NAME SELECT 'latency' AS chart, unnest(['min', 'max', 'avg']) AS series
        UNION ALL BY NAME SELECT 'malicious' AS chart, 'malicious' AS series)
    GROUP BY ALL""" for name, bounds in DASHBOARD_RANGES.items())


def dashboard_response(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the nested responses for all three charts over several time ranges."""
    tables = map(
        DatasetReader(spark, sf_dir).results, ("popular", "latency", "malicious")
    )
    return maintenance.export_dashboard(
        *tables, DASHBOARD_RANGES, create_workspace(spark, "dashboard")
    )


def publish_chart_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the stored results as JSON dashboard responses, one per chart and hour."""
    tables = map(
        DatasetReader(spark, sf_dir).results, ("popular", "latency", "malicious")
    )
    output_dir = create_workspace(spark, "charts")
    ranges = [DASHBOARD_RANGES["early"]]
    responses = maintenance.publish_chart_answers(tables, output_dir, ranges, HOUR_MS)
    return responses.selectExpr(
        "*",
        "map_values(from_json(answer, 'map<string, array<struct<x double>>>')) AS series",
    ).selectExpr(
        *responses.columns,
        "bigint(size(series)) AS series_count",
        "aggregate(series, 0L, (total, points) -> total + size(points)) AS point_count",
    )


POPULAR_SERIES_FILLED_SQL = f"""
    WITH counts AS (FROM {sql.stored("popular")} WHERE {_IN_RANGE}),
    leaders AS (
        SELECT site_section, row_number() OVER (ORDER BY coalesce(sum(hits), 0) DESC, site_section)::INT AS place
        FROM counts GROUP BY site_section QUALIFY place <= 5)
    SELECT site_section, window_end_ms, place, coalesce(hits, 0) AS hits
    FROM (SELECT *, unnest(generate_series{(*DASHBOARD_RANGE, 15000)}) AS window_end_ms FROM leaders)
    LEFT JOIN counts USING (site_section, window_end_ms)"""


def popular_series_filled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return time series for the five most requested sections, filling missing windows with zero."""
    return series.filled_top_series(
        DatasetReader(spark, sf_dir).results("popular"), *DASHBOARD_RANGE
    )

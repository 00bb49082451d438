"""Batch reports on page popularity and visitor counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from logweir.functions import times
from logweir.operators import popularity, sessions, sketches
from logweir.plans import sql
from logweir.sources.tables import DatasetReader
from logweir.sources.versions import save_table
from logweir.storage import create_workspace
from logweir.streaming import event_time

PATH_SECTION_SQL = f"SELECT {sql.section()} AS site_section, count(*) AS hits FROM access_events GROUP BY ALL"


def path_section(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count requests per site section over the whole log."""
    return (
        popularity.with_section(_access(spark, sf_dir))
        .groupBy("site_section")
        .agg(count("*").alias("hits"))
    )


EPOCH_DAY_SQL = "SELECT floor(ts_ms / 86400000)::INT AS epoch_day, count(*) AS hits FROM access_events GROUP BY ALL"


def epoch_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count requests per UTC epoch day, grouping those without a timestamp under null."""
    day = times.epoch_day(col("ts_ms")).alias("epoch_day")
    return _access(spark, sf_dir).groupBy(day).agg(count("*").alias("hits"))


WINDOW_LABEL_SQL = f"""
    SELECT access_id, {sql.date_of(sql.WINDOW_END)} AS window_date, {sql.WINDOW_END} AS window_end_ms
    FROM access_events"""


def window_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the window key (date and end time) under which each request is aggregated."""
    return _access(spark, sf_dir).select(
        "access_id", *times.window_key_columns(times.window_end(col("ts_ms")))
    )


TUMBLING_AGGREGATE_SQL = f"""
    SELECT http_code, {sql.WINDOW_END} AS window_end_ms, count(*) AS hits, sum(body_bytes)::BIGINT AS total_bytes
    FROM access_events WHERE ts_ms IS NOT NULL GROUP BY ALL"""


def tumbling_aggregate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count requests and sum bytes per HTTP status and tumbling window."""
    aggregates = [count("*").alias("hits"), F.sum("body_bytes").alias("total_bytes")]
    return event_time.tumbling_aggregate(
        _access(spark, sf_dir), keys=["http_code"], aggregates=aggregates
    )


POPULAR_PAGES_SQL = f"SELECT * FROM {sql.popular()}"


def popular_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count requests per site section and window."""
    return popularity.popular_pages(_access(spark, sf_dir))


TOP_SECTIONS_PER_WINDOW_SQL = f"""
    SELECT window_end_ms, row_number() OVER (same ORDER BY hits DESC, site_section)::INT AS place, site_section,
        hits, hits / sum(hits) OVER same AS hit_share
    FROM {sql.popular()} WINDOW same AS (PARTITION BY window_end_ms) QUALIFY place <= 3"""


def top_sections_per_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three most requested sections in each window."""
    return popularity.top_sections_per_window(_access(spark, sf_dir))


TOP_PAGES_PER_SECTION_SQL = f"""
    SELECT site_section, row_number() OVER (PARTITION BY site_section ORDER BY hits DESC, page)::INT AS place,
        page, hits, visitors
    FROM (
        SELECT {sql.section("page")} AS site_section, page, count(*) AS hits, count(DISTINCT ip) AS visitors
        FROM (SELECT ip, split_part(url_path, '?', 1) AS page FROM access_events WHERE url_path IS NOT NULL)
        GROUP BY ALL)
    QUALIFY place <= 10"""


def top_pages_per_section(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most requested pages in each section, with distinct visitor counts."""
    return popularity.top_pages_per_section(_access(spark, sf_dir))


TRAFFIC_SOURCES_SQL = f"""
    SELECT site_section, referer_host, count(*) AS requests, count(DISTINCT ip) AS visitors,
        count(*) / sum(count(*)) OVER (PARTITION BY site_section) AS request_share
    FROM (
        SELECT ip, {sql.section()} AS site_section,
            regexp_split_to_array(regexp_replace(nullif(referer, '-'), '^[A-Za-z]+://', ''), '[/?#]')[1] AS site,
            translate(regexp_replace(coalesce(site, ''), ':[0-9]+$', ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS referer_host
        FROM access_events)
    GROUP BY site_section, referer_host"""


def traffic_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count requests and distinct visitors per section and referrer host."""
    return popularity.traffic_sources(_access(spark, sf_dir))


TRENDING_SECTIONS_SQL = f"""
    WITH counts AS (
        SELECT {sql.period_start("ts_ms", 300000)} AS start_ms, {sql.section()} AS site_section, count(*) AS hits
        FROM access_events WHERE ts_ms IS NOT NULL GROUP BY ALL),
    steps AS (
        SELECT now.*, coalesce(past.hits, 0) AS previous_hits FROM counts AS now
        LEFT JOIN counts AS past ON past.site_section = now.site_section AND past.start_ms = now.start_ms - 300000)
    SELECT start_ms AS period_start_ms,
        row_number() OVER (PARTITION BY start_ms ORDER BY previous_hits - hits, site_section)::INT AS place,
        site_section, hits, previous_hits
    FROM steps WHERE hits > previous_hits QUALIFY place <= 3"""


def trending_sections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sections with the largest increase in requests between consecutive five-minute periods."""
    return popularity.trending_sections(_access(spark, sf_dir))


VISITOR_SESSIONS_SQL = """
    WITH pauses AS (
        SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY ip ORDER BY ts_ms) > 1800000 AS after_pause
        FROM access_events WHERE ip IS NOT NULL AND ts_ms IS NOT NULL),
    visits AS (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ip ORDER BY ts_ms) AS visit FROM pauses)
    SELECT ip, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS requests,
        count(*) FILTER (http_code >= 400) AS errors, first(url_path ORDER BY ts_ms, access_id) AS entry_path,
        last(url_path ORDER BY ts_ms, access_id) AS exit_path
    FROM visits GROUP BY ip, visit"""


def visitor_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize requests by IP address, reporting each session's time range, entry page and error count."""
    return sessions.visitor_sessions(_access(spark, sf_dir))


def visitor_summaries_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save a visitor sketch per section and hour, then merge them to estimate distinct visitors per section."""
    summaries = save_table(
        sketches.visitor_summaries(_access(spark, sf_dir)),
        create_workspace(spark, "visitor-summaries"),
    )
    return sketches.merge_visitor_summaries(summaries)


def _access(spark: SparkSession, sf_dir: str) -> DataFrame:
    return DatasetReader(spark, sf_dir).read("access_events")

"""Page and section popularity metrics. Counts include all HTTP methods, status codes and duplicate events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, when

from logweir.functions.text import page_of, path_section, referer_host
from logweir.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, WINDOW_MS, period_start
from logweir.operators.frames import top_per_group
from logweir.operators.series import filter_time_range
from logweir.operators.skew import with_group_sum
from logweir.streaming.event_time import sliding_aggregate, tumbling_aggregate

ROLLUP_GRAINS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}


def with_section(access: DataFrame) -> DataFrame:
    return access.withColumn("site_section", path_section(col("url_path")))


def popular_pages(access: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Count ``hits`` per ``site_section`` and tumbling window."""
    return tumbling_aggregate(
        with_section(access), size_ms, ["site_section"], [_hit_count()]
    )


def sliding_popularity(
    access: DataFrame, size_ms: int = MINUTE_MS, slide_ms: int = WINDOW_MS
) -> DataFrame:
    """Count ``hits`` per section and sliding window. Apply ``with_event_time`` to the input first."""
    return sliding_aggregate(
        with_section(access), size_ms, slide_ms, ["site_section"], [_hit_count()]
    )


def top_sections_per_window(
    access: DataFrame, k: int = 3, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Return the top ``k`` sections by hits in each window, with their share of the window's requests."""
    counts = popular_pages(access, size_ms)
    totals = counts.groupBy("window_end_ms").agg(F.sum("hits").alias("total"))
    top_sections = top_per_group(
        counts, ["window_end_ms"], [desc("hits"), "site_section"], k
    )
    return top_sections.join(totals, "window_end_ms").selectExpr(
        "window_end_ms", "place", "site_section", "hits", "hits / total AS hit_share"
    )


def top_pages_per_section(access: DataFrame, k: int = 10) -> DataFrame:
    """Return each section's top ``k`` pages by hits, with distinct visitor counts. Query strings are ignored."""
    page_counts = (
        access.filter(col("url_path").isNotNull())
        .groupBy(page_of(col("url_path")).alias("page"))
        .agg(_hit_count(), count_distinct("ip").alias("visitors"))
        .withColumn("site_section", path_section(col("page")))
    )
    top_pages = top_per_group(page_counts, ["site_section"], [desc("hits"), "page"], k)
    return top_pages.select("site_section", "place", "page", "hits", "visitors")


def trending_sections(
    access: DataFrame, k: int = 3, period_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Return each period's top ``k`` sections by increase in hits over the previous period."""
    # Emit each count twice: once for its own period and once as the next period's baseline.
    stacked_counts = popular_pages(access, period_ms).selectExpr(
        "site_section",
        f"stack(2, window_end_ms - {period_ms}, hits, 0L, window_end_ms, 0L, hits) AS (period_start_ms, now, past)",
    )
    growing_sections = (
        stacked_counts.groupBy("period_start_ms", "site_section")
        .agg(F.sum("now").alias("hits"), F.sum("past").alias("previous_hits"))
        .filter("hits > previous_hits")
    )
    sort_order = [expr("hits - previous_hits").desc(), "site_section"]
    top_sections = top_per_group(growing_sections, ["period_start_ms"], sort_order, k)
    return top_sections.select(
        "period_start_ms", "place", "site_section", "hits", "previous_hits"
    )


def traffic_sources(access: DataFrame) -> DataFrame:
    """Compute requests, distinct visitors and share of section traffic per site section and referrer host."""
    sources = (
        with_section(access)
        .groupBy("site_section", referer_host(col("referer")).alias("referer_host"))
        .agg(count("*").alias("requests"), count_distinct("ip").alias("visitors"))
    )
    sources_with_totals = with_group_sum(sources, "site_section", "requests", "total")
    return sources_with_totals.selectExpr(
        *sources.columns, "requests / total AS request_share"
    )


def popular_rollups(popular: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Roll up stored counts by minute, hour and day. Windows are assigned to periods by their start time."""
    window_start = col("window_end_ms") - size_ms
    periods = [
        period_start(window_start, period_ms).alias(grain)
        for grain, period_ms in ROLLUP_GRAINS.items()
    ]
    return (
        popular.unpivot(["site_section", "hits"], periods, "grain", "period_start_ms")
        .groupBy("grain", "site_section", "period_start_ms")
        .agg(
            count("*").alias("stored_windows"),
            F.sum("hits").alias("hits"),
            F.max("hits").alias("peak_hits"),
        )
    )


def reconcile_popular(
    stored: DataFrame, access: DataFrame, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Compare stored and recomputed counts over the windows the events span, adding a ``verdict`` to each row.

    The verdict is ``missing`` (no stored row), ``extra`` (no recomputed row), ``equal`` or ``differs``.
    """
    time_range = access.agg(F.min("ts_ms"), F.max("ts_ms")).first()
    first_end_ms, last_end_ms = (
        (1, 0)
        if time_range[0] is None
        else (ms - ms % size_ms + size_ms for ms in time_range)
    )
    join_keys = ["site_section", "window_end_ms"]
    stored_counts = filter_time_range(stored, first_end_ms, last_end_ms).selectExpr(
        *join_keys, "hits AS stored_hits", "true AS kept"
    )
    recomputed_counts = popular_pages(access, size_ms).withColumnRenamed(
        "hits", "counted_hits"
    )
    verdict = (
        when(col("kept").isNull(), "missing")
        .when(col("counted_hits").isNull(), "extra")
        .when(col("stored_hits") == col("counted_hits"), "equal")
        .otherwise("differs")
    )
    return stored_counts.join(recomputed_counts, join_keys, "full").select(
        *join_keys, "stored_hits", "counted_hits", verdict.alias("verdict")
    )


def _hit_count() -> Column:
    return count("*").alias("hits")

"""Bounded-size sketches for approximate distinct visitor counts and heavy-hitter paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from logweir.functions.times import HOUR_MS, WINDOW_MS, period_start
from logweir.operators.popularity import with_section
from logweir.streaming.event_time import tumbling_aggregate

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14

TRACKED_PATHS = 2_000
PATH_SUMMARY_SCHEMA = "paths array<struct<url_path: string, hits: bigint>>, total_requests bigint, max_error bigint"


def visitors_per_window(access: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Compute the exact ``requests`` count and approximate distinct ``visitors`` per window."""
    visitors = hll_sketch_estimate(_visitor_sketch()).alias("visitors")
    return tumbling_aggregate(
        access, size_ms, [], [count("*").alias("requests"), visitors]
    )


def visitor_summaries(access: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of IP addresses per site section and hour."""
    visits = with_section(access.filter("ip IS NOT NULL AND ts_ms IS NOT NULL"))
    hour = period_start(col("ts_ms"), HOUR_MS).alias("hour_start_ms")
    return visits.groupBy("site_section", hour).agg(_visitor_sketch().alias("sketch"))


def merge_visitor_summaries(summaries: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate distinct ``visitors`` per section. Each IP counts once across all hours."""
    visitors = hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors")
    return summaries.groupBy("site_section").agg(
        count("*").alias("active_hours"), visitors
    )


def summarise_paths(
    access: DataFrame,
    previous_summary: DataFrame | None = None,
    capacity: int = TRACKED_PATHS,
) -> DataFrame:
    """Merge the requests and an optional ``previous_summary`` into one row with at most ``capacity`` counters.

    Implements the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012): sum the counts,
    then subtract the largest evicted count from every counter. A path's true count exceeds its counter by at most
    ``max_error``, which stays below ``total_requests / capacity``.
    """
    entries = access.filter("url_path IS NOT NULL").selectExpr(
        "url_path", "1L AS hits", "1L AS seen", "0L AS error"
    )
    if previous_summary is not None:
        entries = entries.union(
            previous_summary.selectExpr("inline(paths)", "0L", "0L")
        )
        # Carry the previous totals forward in a zero-hit placeholder row, which does not affect any counter.
        entries = entries.union(
            previous_summary.selectExpr("''", "0L", "total_requests", "max_error")
        )
    # The grand total row has a null path and the most hits, so the limit retains it along with the top paths.
    counts = entries.rollup("url_path").agg(
        *(F.sum(name).alias(name) for name in ("hits", "seen", "error"))
    )
    top_counts = counts.orderBy(desc("hits"), "url_path").limit(capacity + 2)
    merged = top_counts.selectExpr(
        "collect_list(struct(url_path, hits)) FILTER (WHERE url_path IS NOT NULL) AS paths",
        f"IF(count(url_path) > {capacity}, min(hits), 0) AS cut",
        "coalesce(max(seen), 0) AS total_requests",
        "coalesce(max(error), 0) AS error",
    )
    return merged.selectExpr(
        "transform(filter(paths, p -> p.hits > cut), p -> struct(p.url_path, p.hits - cut AS hits)) AS paths",
        "total_requests",
        "error + cut AS max_error",
    )


def heavy_paths(summary: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return all paths that may have at least ``1 / inverse_support`` of the requests. ``hits`` is a close lower bound."""
    counters = summary.selectExpr("inline(paths)", "total_requests", "max_error")
    return counters.filter(
        f"(hits + max_error) * {inverse_support} >= total_requests"
    ).drop("max_error")


def _visitor_sketch() -> Column:
    # Hash the IP address first because the sketch ignores empty strings.
    return hll_sketch_agg(when(col("ip").isNotNull(), xxhash64("ip")), _SKETCH_BITS)

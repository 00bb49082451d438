"""Gap-based sessionization for visits, bursts and incidents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    session_window,
    struct,
    when,
)

from logweir.functions.times import MINUTE_MS, SECOND_MS, period_start
from logweir.streaming.event_time import EVENT_TIME, format_duration


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    gap_ms: int,
    aggregates: Sequence[Column],
    block_ms: int | None = None,
) -> DataFrame:
    """Merge each key's disjoint spans (``start_ms``, ``end_ms``) that are at most ``gap_ms`` apart.

    The ``aggregates`` must support re-aggregating their own output. With ``block_ms``, each time block is merged
    independently, and only spans near a block boundary (about two per block) are then merged in a single task.
    Input spans must not cross a block boundary.
    """
    if block_ms:
        block_start = period_start(col("start_ms"), block_ms)
        merged = merge_spans(
            spans.withColumn("_part", block_start), [*keys, "_part"], gap_ms, aggregates
        )
        is_interior = (col("start_ms") - gap_ms > block_start) & (
            col("end_ms") + gap_ms < block_start + block_ms
        )
        rekeyed = merged.withColumn("_part", when(is_interior, col("start_ms")))
        return merge_spans(rekeyed, [*keys, "_part"], gap_ms, aggregates).drop("_part")
    window_spec = Window.partitionBy(*keys).orderBy("start_ms")
    is_new_session = col("start_ms") - lag("end_ms").over(window_spec) > gap_ms
    return (
        spans.withColumn("_pause", is_new_session)
        .withColumn("_run", count_if("_pause").over(window_spec))
        .groupBy(*keys, "_run")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *aggregates
        )
        .drop("_run")
    )


def visitor_sessions(
    access: DataFrame, gap_ms: int = 30 * MINUTE_MS, tiebreaker: str = "access_id"
) -> DataFrame:
    """Sessionize requests by IP, splitting on gaps over ``gap_ms``, with entry page, exit page and error count.

    Requests in the same ``gap_ms`` time bucket always share a session, so they are pre-aggregated per bucket.
    Even a gateway with a third of the traffic then has only a few dozen rows per day to sort.
    """
    page_view = struct("ts_ms", tiebreaker, "url_path")
    buckets = (
        access.filter("ip IS NOT NULL AND ts_ms IS NOT NULL")
        .groupBy("ip", period_start(col("ts_ms"), gap_ms))
        .agg(
            F.min("ts_ms").alias("start_ms"),
            F.max("ts_ms").alias("end_ms"),
            count("*").alias("requests"),
            count_if(col("http_code") >= 400).alias("errors"),
            F.min(page_view).alias("entry"),
            F.max(page_view).alias("exit"),
        )
    )
    aggregates = [
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        F.min("entry").alias("entry"),
        F.max("exit").alias("exit"),
    ]
    return merge_spans(buckets, ["ip"], gap_ms, aggregates).selectExpr(
        "ip",
        "start_ms",
        "end_ms",
        "requests",
        "errors",
        "entry.url_path AS entry_path",
        "exit.url_path AS exit_path",
    )


def bursts(
    events: DataFrame, key: str, gap_ms: int = 30 * SECOND_MS, min_events: int = 5
) -> DataFrame:
    """Find bursts of at least ``min_events`` events per key with no gap longer than ``gap_ms``.

    Supports batch and streaming input. Apply ``with_event_time`` first.
    """
    return (
        events.groupBy(key, session_window(EVENT_TIME, format_duration(gap_ms)))
        .agg(
            F.min("ts_ms").alias("start_ms"),
            F.max("ts_ms").alias("end_ms"),
            count("*").alias("events"),
        )
        .filter(col("events") >= min_events)
        .drop("session_window")
    )

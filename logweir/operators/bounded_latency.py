"""Latency metrics for pairs whose events are at most ``max_gap_ms`` apart.

An interval join would send a hot id to a single task and materialize all its pairs. Instead, events are assigned
to overlapping *frames*: a core interval of requests, padded by ``max_gap_ms`` on both sides to include matching
client events. Within a frame an id has at most one row per log and millisecond, unless extra columns are kept, and
per-request metrics are computed from running sums over those rows. In streaming, a frame is a regular event-time
window: once the watermark passes it, Spark emits the complete frame and evicts its state.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
)

from logweir.functions.times import MINUTE_MS, WINDOW_MS, window_end
from logweir.operators.frames import union_by_name
from logweir.operators.latency import (
    union_logs,
    latency_totals,
    mean_latency,
    filter_joinable_events,
)
from logweir.operators.sessions import merge_spans
from logweir.streaming.event_time import (
    EVENT_TIME,
    event_window,
    to_logged_millis,
    tumbling_aggregate,
)

MAX_GAP_MS = MINUTE_MS

# Number of windows each task scans for incidents: one day at the default window size.
_BLOCK_WINDOWS = 5_760


def assign_frames(
    events: DataFrame,
    max_gap_ms: int = MAX_GAP_MS,
    size_ms: int = WINDOW_MS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Assign events from ``union_logs`` to frames and count the occurrences of each event as ``copies``.

    A ``frame`` is identified by its end time. Each request belongs to exactly one frame, as does each whole
    window of ``size_ms``. Streaming input requires an event-time column.
    """
    core_ms = max(-(-2 * max_gap_ms // size_ms), 1) * size_ms
    ts_ms = col("ts_ms")
    if EVENT_TIME in events.columns:
        frame = event_window(core_ms + 2 * max_gap_ms, core_ms, -max_gap_ms)
        frame_end = to_logged_millis("frame.end")
    else:
        first_end, last_end = (
            window_end(ts_ms + offset, core_ms) + max_gap_ms
            for offset in (-max_gap_ms, max_gap_ms)
        )
        frame = explode(sequence(first_end, last_end, lit(core_ms)))
        frame_end = col("frame")
    in_core = frame_end == window_end(ts_ms, core_ms) + max_gap_ms
    # Make the flag non-nullable. Otherwise its nullability, and so the state schema, would vary with a batch's inputs.
    is_request = coalesce("is_request", lit(False)).alias("is_request")
    return (
        events.select(frame.alias("frame"), "request_id", "ts_ms", is_request, *keep)
        .filter(in_core | ~col("is_request"))
        .groupBy("frame", "request_id", "ts_ms", "is_request", *keep)
        .agg(count("*").alias("copies"))
        .withColumn("frame", frame_end)
    )


def match_requests_within_gap(
    frames: DataFrame, max_gap_ms: int = MAX_GAP_MS, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute latency metrics for each request row from the client events within ``max_gap_ms``.

    The result includes ``requests``, ``pairs``, ``total_ms``, ``min_ms``, ``max_ms`` and the ``keep`` columns.
    """
    asc_window = Window.partitionBy("frame", "request_id").orderBy("ts_ms")
    desc_window = Window.partitionBy("frame", "request_id").orderBy(desc("ts_ms"))
    # Spark recomputes a sliding range for every row, but evaluates an unbounded preceding range incrementally.
    to_upper_bound = asc_window.rangeBetween(Window.unboundedPreceding, max_gap_ms)
    below_lower_bound = asc_window.rangeBetween(
        Window.unboundedPreceding, -max_gap_ms - 1
    )
    from_lower_bound = desc_window.rangeBetween(Window.unboundedPreceding, max_gap_ms)

    def sum_within_gap(column: str) -> Column:
        return F.sum(column).over(to_upper_bound) - coalesce(
            F.sum(column).over(below_lower_bound), lit(0)
        )

    # Repartition explicitly, since the windows' own shuffle would include the derived columns. Low-cardinality
    # columns are placed next to each other for better compression.
    projected = frames.select(
        "request_id", "copies", "is_request", "frame", "ts_ms", *keep
    )
    partitioned = projected.repartition("frame", "request_id").selectExpr(
        "*",
        "IF(is_request, NULL, ts_ms) AS answer_ms",
        "IF(is_request, 0, copies) AS answers",
        "IF(is_request, 0, copies * (ts_ms - frame)) AS offsets",
    )
    with_metrics = partitioned.withColumns(
        {
            "answers": sum_within_gap("answers"),
            "offsets": sum_within_gap("offsets"),
            "last_ms": F.max("answer_ms").over(to_upper_bound),
            "first_ms": F.min("answer_ms").over(from_lower_bound),
        }
    )
    return with_metrics.filter("is_request").selectExpr(
        "request_id",
        "ts_ms",
        *keep,
        "copies AS requests",
        "copies * answers AS pairs",
        "copies * CAST(offsets - answers * (ts_ms - frame) AS decimal(19)) AS total_ms",
        "IF(answers > 0, first_ms - ts_ms, NULL) AS min_ms",
        "IF(answers > 0, last_ms - ts_ms, NULL) AS max_ms",
    )


def aggregate_frame_windows(
    frames: DataFrame, max_gap_ms: int = MAX_GAP_MS, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Compute ``latency_totals`` for each window in ``frames`` that has at least one pair."""
    return tumbling_aggregate(
        match_requests_within_gap(frames, max_gap_ms).filter("pairs > 0"),
        size_ms,
        [],
        latency_totals(),
    )


def unanswered_requests(frames: DataFrame, max_gap_ms: int = MAX_GAP_MS) -> DataFrame:
    """Return requests with no matching client event within ``max_gap_ms``, preserving duplicates."""
    extra_columns = frames.drop(
        "frame", "request_id", "ts_ms", "is_request", "copies"
    ).columns
    return (
        match_requests_within_gap(frames, max_gap_ms, extra_columns)
        .filter("pairs = 0")
        .withColumn("copy", explode(sequence(lit(1), "requests")))
        .select("request_id", "ts_ms", *extra_columns)
    )


def latency_incidents(
    access: DataFrame,
    client: DataFrame,
    slow_ms: int = 200,
    max_gap_ms: int = MAX_GAP_MS,
    size_ms: int = WINDOW_MS,
) -> DataFrame:
    """Merge consecutive windows whose mean latency exceeds ``slow_ms`` into incidents."""
    slow_windows = (
        aggregate_frame_windows(
            _build_batch_frames(access, client, max_gap_ms, size_ms),
            max_gap_ms,
            size_ms,
        )
        .filter(col("total_ms") > col("pairs").cast("decimal(19)") * slow_ms)
        .withColumns(
            {"start_ms": col("window_end_ms") - size_ms, "end_ms": col("window_end_ms")}
        )
    )
    incidents = merge_spans(
        slow_windows, [], 0, latency_totals(), block_ms=_BLOCK_WINDOWS * size_ms
    )
    return incidents.select("start_ms", "end_ms", "pairs", mean_latency(), "max_ms")


def latency_by_load(
    access: DataFrame,
    client: DataFrame,
    max_gap_ms: int = MAX_GAP_MS,
    size_ms: int = WINDOW_MS,
) -> DataFrame:
    """Compute mean latency by ``load_floor``: a window's request count, rounded down to a power of two."""
    requests = union_by_name(
        match_requests_within_gap(
            _build_batch_frames(access, client, max_gap_ms, size_ms), max_gap_ms
        ),
        access.filter("request_id IS NULL").selectExpr("ts_ms", "1L AS requests"),
    )
    agg_exprs = [F.sum("requests").alias("requests"), *latency_totals()]
    return (
        tumbling_aggregate(requests, size_ms, [], agg_exprs)
        .groupBy(expr("shiftleft(1L, length(bin(requests)) - 1) AS load_floor"))
        .agg(count("*").alias("window_count"), *agg_exprs)
        .select("load_floor", "window_count", "requests", "pairs", mean_latency())
    )


def _build_batch_frames(
    access: DataFrame, client: DataFrame, max_gap_ms: int, size_ms: int
) -> DataFrame:
    return assign_frames(
        filter_joinable_events(union_logs(access, client)), max_gap_ms, size_ms
    )

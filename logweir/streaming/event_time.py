"""Event time, watermarks and windows. These functions also accept batch DataFrames, where watermarks have no effect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    raise_error,
    timestamp_millis,
    unix_millis,
    when,
    window,
)

from logweir.functions.times import SECOND_MS, WINDOW_MS, window_end

EVENT_TIME = "event_time"
WATERMARK_DELAY_MS = 30 * SECOND_MS

# Spark's watermark starts at the epoch and would treat all earlier events as late. Event time is therefore the logged
# time plus this offset, and windows are shifted back on output. This allows 120,000 years on either side of the epoch.
_EVENT_TIME_OFFSET_MS = 4 * 10**15
EVENT_TIME_LIMIT_MS = 39 * 10**14
_END_OF_INPUT_MS = 9 * 10**15


def with_event_time(
    events: DataFrame,
    time_col: str = "ts_ms",
    delay_ms: int = WATERMARK_DELAY_MS,
    end_of_input: DataFrame | None = None,
) -> DataFrame:
    """Add ``event_time`` with a watermark delay of ``delay_ms``. Rows with a null timestamp are dropped.

    The column is offset from the logged time, so use it only for windows and joins. A time beyond
    ``EVENT_TIME_LIMIT_MS`` is out of range and raises an error. ``Run.event_time`` quarantines such rows.

    A watermark never passes the last windows of a bounded stream. Any row in the ``end_of_input`` stream
    acts as a sentinel: it advances the watermark past all windows and is then filtered out.
    """
    logged_ms = col(time_col)
    range_error = raise_error(format_string("the time %d fits no timestamp", logged_ms))
    shifted_ms = when(
        ~logged_ms.between(-EVENT_TIME_LIMIT_MS, EVENT_TIME_LIMIT_MS), range_error
    ).otherwise(logged_ms + _EVENT_TIME_OFFSET_MS)
    timestamped_df = events.filter(logged_ms.isNotNull()).withColumn(
        EVENT_TIME, timestamp_millis(shifted_ms)
    )
    if end_of_input is None:
        return timestamped_df.withWatermark(EVENT_TIME, format_duration(delay_ms))
    sentinel_time = timestamp_millis(lit(_END_OF_INPUT_MS))
    return (
        timestamped_df.unionByName(
            end_of_input.select(sentinel_time.alias(EVENT_TIME)),
            allowMissingColumns=True,
        ).withWatermark(EVENT_TIME, format_duration(delay_ms))
        # A filter on any other column would be pushed down below the watermark, dropping the sentinel too early.
        .filter(col(EVENT_TIME) < sentinel_time)
    )


def event_window(size_ms: int, slide_ms: int, start_ms: int) -> Column:
    """Return windows over ``event_time``, aligned so that one starts at the logged time ``start_ms``."""
    return window(
        EVENT_TIME,
        format_duration(size_ms),
        format_duration(slide_ms),
        format_duration((start_ms + _EVENT_TIME_OFFSET_MS) % slide_ms),
    )


def to_logged_millis(event_time: Column | str) -> Column:
    """Convert an event time or an ``event_window`` boundary back to the logged time in epoch milliseconds."""
    return unix_millis(event_time) - _EVENT_TIME_OFFSET_MS


def tumbling_aggregate(
    events: DataFrame,
    size_ms: int = WINDOW_MS,
    keys: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate by key and epoch-aligned window, identified by ``window_end_ms``. Empty windows produce no row.

    Partial aggregation before the shuffle prevents skew from a hot key or from the single current window of a
    live stream. Streams need ``with_event_time`` first; batch DataFrames only need ``ts_ms``.
    """
    if EVENT_TIME in events.columns:
        return sliding_aggregate(events, size_ms, size_ms, keys, aggregates)
    window_end_col = window_end(col("ts_ms"), size_ms).alias("window_end_ms")
    return (
        events.filter(col("ts_ms").isNotNull())
        .groupBy(*keys, window_end_col)
        .agg(*aggregates)
    )


def sliding_aggregate(
    events: DataFrame,
    size_ms: int,
    slide_ms: int,
    keys: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate by key and ``event_time`` window, with a window ending at every multiple of ``slide_ms``."""
    aggregated_df = events.groupBy(
        *keys, event_window(size_ms, slide_ms, -size_ms)
    ).agg(*aggregates)
    return aggregated_df.withColumn(
        "window", to_logged_millis("window.end")
    ).withColumnRenamed("window", "window_end_ms")


def format_duration(ms: int) -> str:
    return f"{ms} milliseconds"

"""Latency metrics: the time from a request's server log entry to its client log entry.

A *pair* is a server event and a client event with the same request id and non-null timestamps. Ids should be
unique, but retries, redeliveries and placeholders like ``-`` create duplicates, making the join many-to-many.
A single id can therefore produce trillions of pairs. Only ``correlate_requests`` materializes them, since they
are its output; statistics are derived from one summary per id and join side.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    struct,
    try_divide,
)

from logweir.functions.times import (
    HOUR_MS,
    WINDOW_MS,
    epoch_day,
    latency_millis,
    period_start,
    window_end,
    window_key_columns,
)
from logweir.operators.frames import union_by_name, top_per_group
from logweir.operators.skew import salted_join
from logweir.streaming.event_time import EVENT_TIME, format_duration, tumbling_aggregate

# Values a web server logs when a request has no id.
PLACEHOLDER_IDS = ("-",)

# Buffer size at which a task merges its summaries. Merging needs several times this much memory.
_BUFFER_BYTES = 8 << 20
# Buffer space for the highest-count summaries, which are retained after a flush to merge with later events.
_MAX_CARRYOVER_BYTES = _BUFFER_BYTES // 4
# Rows per output batch for the summaries that are not retained.
_BATCH_ROWS = 10_000


def filter_joinable_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null request id and timestamp."""
    return events.filter("request_id IS NOT NULL AND ts_ms IS NOT NULL")


def union_logs(
    access: DataFrame, client: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Union both logs as ``request_id``, ``ts_ms`` and ``is_request``, plus the access log's ``keep`` columns."""
    return union_by_name(
        access.select("request_id", "ts_ms", lit(True).alias("is_request"), *keep),
        client.select("request_id", "ts_ms", lit(False).alias("is_request")),
    )


def project_join_side(
    events: DataFrame, suffix: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``request_id``, ``timestamp_<suffix>``, any event time and the ``keep`` columns for one join side."""
    renames = {"ts_ms": f"timestamp_{suffix}", EVENT_TIME: f"{EVENT_TIME}_{suffix}"}
    time_columns = [name for name in renames if name in events.columns]
    return (
        filter_joinable_events(events)
        .select(*keep, "request_id", *time_columns)
        .withColumnsRenamed(renames)
    )


def correlate_requests(
    access: DataFrame,
    client: DataFrame,
    max_gap_ms: int | None = None,
    keep: Sequence[str] = (),
    hot_access: Sequence[str] = PLACEHOLDER_IDS,
    hot_client: Sequence[str] = (),
) -> DataFrame:
    """Return one row per pair, with ``timestamp_server``, ``latency_ms`` and the ``keep`` columns of either log.

    A stream-stream join keeps unbounded state unless ``max_gap_ms`` is set and both inputs use
    ``with_event_time``. Hot ids from either log are salted across tasks; a streaming query must be
    resumed with the same hot ids it started with.
    """
    requests = project_join_side(
        access, "server", [name for name in keep if name in access.columns]
    )
    responses = project_join_side(
        client, "client", [name for name in keep if name not in access.columns]
    )
    pairs = salted_join(requests, responses, "request_id", hot_access, hot_client)
    latency = latency_millis(col("timestamp_server"), col("timestamp_client"))
    if max_gap_ms is not None:
        pairs = pairs.filter(F.abs(latency) <= max_gap_ms)
        if EVENT_TIME in access.columns and EVENT_TIME in client.columns:
            # Repeat the bound as an event-time range condition so Spark can evict join state.
            gap = expr(f"INTERVAL {format_duration(max_gap_ms)}")
            server_time = col(f"{EVENT_TIME}_server")
            pairs = pairs.filter(
                col(f"{EVENT_TIME}_client").between(
                    server_time - gap, server_time + gap
                )
            )
    return pairs.select(*keep, "timestamp_server", latency.alias("latency_ms"))


def summarise_times(
    events: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute the count, sum, min and max of event timestamps per key. Partial summaries can be merged."""
    return events.groupBy(*keys).agg(
        count("*").alias("events"),
        # Summing a few million epoch timestamps would overflow 64 bits.
        F.sum(col("ts_ms").cast("decimal(20)")).alias("sum_ms"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
        *extra_aggs,
    )


def summarise_per_partition(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate each partition like ``summarise_times``, without shuffle or state, for a streaming join.

    Spark's built-in aggregations would delay rows ahead of a streaming join. Memory per task is bounded
    regardless of input size: the most frequent keys get one summary each, while rare keys may get several.
    """
    partials = events.selectExpr(
        *keys,
        "1L AS events",
        "CAST(ts_ms AS decimal(30)) AS sum_ms",
        "ts_ms AS first_ms",
        "ts_ms AS last_ms",
    )
    keys, aggregates = list(keys), [
        ("events", "sum"),
        ("sum_ms", "sum"),
        ("first_ms", "min"),
        ("last_ms", "max"),
    ]

    def merge_batches(batches: list[pa.RecordBatch]) -> pa.Table:
        table = pa.Table.from_batches(batches)
        merged = table.group_by(keys, use_threads=False).aggregate(aggregates)
        return merged.rename_columns(table.column_names).cast(table.schema)

    def flush(
        buffer: list[pa.RecordBatch], carryover_bytes: int
    ) -> Iterator[pa.RecordBatch]:
        merged = merge_batches(buffer)
        buffer.clear()
        sorted_indices = pc.sort_indices(merged, [("events", "descending")])
        carryover_rows = len(merged) * carryover_bytes // merged.nbytes
        # Copy the rows, since a slice would keep the whole table in memory.
        for start in range(carryover_rows, len(merged), _BATCH_ROWS):
            yield from merged.take(
                sorted_indices[start : start + _BATCH_ROWS]
            ).to_batches()
        buffer.extend(merged.take(sorted_indices[:carryover_rows]).to_batches())

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _BUFFER_BYTES:
                yield from flush(buffer, _MAX_CARRYOVER_BYTES)
                buffered_bytes = sum(retained.nbytes for retained in buffer)
        if buffer:
            yield from flush(buffer, 0)

    return partials.mapInArrow(summarise_batches, partials.schema)


def join_summaries(
    requests: DataFrame,
    responses: DataFrame,
    how: str = "inner",
    hot_ids: Sequence[str] = (),
) -> DataFrame:
    """Join request and client summaries on ``request_id`` and derive the pair count and total, min and max latency."""
    summary = struct("events", "sum_ms", "first_ms", "last_ms").alias("answer")
    return salted_join(
        requests,
        responses.select("request_id", summary),
        "request_id",
        hot_ids,
        how=how,
    ).selectExpr(
        *requests.columns,
        "events * answer.events AS pairs",
        "events * answer.sum_ms - answer.events * sum_ms AS total_ms",
        "answer.first_ms - last_ms AS min_ms",
        "answer.last_ms - first_ms AS max_ms",
    )


def latency_totals() -> list[Column]:
    """Return aggregate expressions that merge partial ``pairs``, ``total_ms``, ``min_ms`` and ``max_ms`` values."""
    return [
        coalesce(F.sum("pairs"), lit(0)).alias("pairs"),
        F.sum("total_ms").alias("total_ms"),
        F.min("min_ms").alias("min_ms"),
        F.max("max_ms").alias("max_ms"),
    ]


def mean_latency() -> Column:
    return try_divide(col("total_ms").cast("double"), "pairs").alias("avg_ms")


def aggregate_latency_windows(
    access: DataFrame, client: DataFrame, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Compute ``latency_totals`` per server-time window."""
    window = window_end(col("ts_ms"), size_ms).alias("window")
    requests = summarise_times(filter_joinable_events(access), ["request_id", window])
    matched = join_summaries(
        requests, summarise_times(filter_joinable_events(client), ["request_id"])
    )
    return tumbling_aggregate(
        matched.withColumnRenamed("last_ms", "ts_ms"), size_ms, [], latency_totals()
    )


def latency_stats(
    access: DataFrame, client: DataFrame, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Compute min, max and mean latency per server-time window, in the latency result table's schema."""
    return stats_by_end(aggregate_latency_windows(access, client, size_ms))


def latency_stats_by_start(
    access: DataFrame, client: DataFrame, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Compute per-window latency statistics in the legacy format of ``stats_by_start``."""
    return stats_by_start(aggregate_latency_windows(access, client, size_ms), size_ms)


def stats_by_end(windows: DataFrame) -> DataFrame:
    return windows.select(
        *window_key_columns(col("window_end_ms")), "min_ms", "max_ms", mean_latency()
    )


def stats_by_start(windows: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Report latency as server minus client time, keyed by window start, with the mean truncated toward zero."""
    start = col("window_end_ms") - size_ms
    return windows.select(
        start.alias("window_start_ms"),
        epoch_day(start).alias("epoch_day"),
        (-windows["max_ms"]).alias("min_ms"),
        (-windows["min_ms"]).alias("max_ms"),
        expr("-(total_ms div pairs)").alias("avg_ms"),
    )


def slowest_requests(access: DataFrame, client: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` slowest pairs per hour, breaking ties by lowest ``access_id`` and ``client_event_id``.

    Only an id's ``k`` earliest requests in the hour and its ``k`` latest client events can form a
    qualifying pair, so all other events are pruned before the join.
    """
    hourly = filter_joinable_events(access).withColumn(
        "hour_start_ms", period_start(col("ts_ms"), HOUR_MS)
    )
    earliest = top_per_group(
        hourly, ["request_id", "hour_start_ms"], ["ts_ms", "access_id"], k
    ).drop("place")
    latest = top_per_group(
        filter_joinable_events(client),
        ["request_id"],
        [desc("ts_ms"), "client_event_id"],
        k,
    )
    detail_columns = [
        "hour_start_ms",
        "access_id",
        "client_event_id",
        "url_path",
        "http_code",
    ]
    pairs = correlate_requests(earliest, latest, keep=detail_columns, hot_access=())
    slowest = top_per_group(
        pairs,
        ["hour_start_ms"],
        [desc("latency_ms"), "access_id", "client_event_id"],
        k,
    )
    return slowest.select(
        "hour_start_ms",
        "place",
        "access_id",
        "client_event_id",
        "latency_ms",
        "url_path",
        "http_code",
    )


def match_coverage(
    access: DataFrame, client: DataFrame, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Count each log's events per window, and how many have a match in the other log at any time."""
    per_id = tumbling_aggregate(
        union_logs(access, client), size_ms, ["request_id"], _row_counts_per_log()
    )
    # Each id is already aggregated to one row per window, regardless of its event count.
    id_window = Window.partitionBy("request_id")
    in_both_logs = (F.max("access_rows").over(id_window) > 0) & (
        F.max("client_rows").over(id_window) > 0
    )
    return (
        per_id.withColumn("matched", in_both_logs & col("request_id").isNotNull())
        .groupBy("window_end_ms")
        .agg(
            expr("sum(access_rows) AS access_rows"),
            expr("sum(IF(matched, access_rows, 0)) AS access_matched"),
            expr("sum(client_rows) AS client_rows"),
            expr("sum(IF(matched, client_rows, 0)) AS client_matched"),
        )
    )


def repeated_request_ids(access: DataFrame, client: DataFrame) -> DataFrame:
    """Find ids duplicated in either log. ``access_times`` above 1 indicates retries; 1 indicates redelivery."""
    by_timestamp = filter_joinable_events(union_logs(access, client)).groupBy(
        "request_id", expr("IF(is_request, ts_ms, NULL)")
    )
    return (
        by_timestamp.agg(*_row_counts_per_log())
        .groupBy("request_id")
        .agg(
            F.sum("access_rows").alias("access_rows"),
            F.sum("client_rows").alias("client_rows"),
            count_if(col("access_rows") > 0).alias("access_times"),
        )
        .filter("access_rows > 1 OR client_rows > 1")
        .selectExpr(
            "request_id",
            "access_rows",
            "client_rows",
            "access_rows * client_rows AS pairs",
            "access_times",
        )
    )


def _row_counts_per_log() -> list[Column]:
    return [
        count_if("is_request").alias("access_rows"),
        count_if(~col("is_request")).alias("client_rows"),
    ]

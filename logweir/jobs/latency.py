"""Streaming jobs that join server access events with client events."""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logweir.functions.times import WINDOW_MS, window_end
from logweir.operators import latency
from logweir.operators.bounded_latency import (
    MAX_GAP_MS,
    assign_frames,
    aggregate_frame_windows,
    unanswered_requests,
)
from logweir.operators.frames import cached
from logweir.sources.results import ResultLayout, ResultStore, ResultTable
from logweir.sources.topics import preview
from logweir.storage import Folder
from logweir.streaming.event_time import tumbling_aggregate
from logweir.streaming.runs import Run
from logweir.streaming.sinks import Batch, Sink, append_batch, batch_sink, read_batches

LATENCY_BY_START = (
    "window_start_ms bigint, epoch_day int, min_ms bigint, max_ms bigint, avg_ms bigint"
)
BOUNDED_LATENCY = ResultLayout(
    ("window_end_ms",),
    "window_end_ms bigint, pairs bigint, min_ms bigint, max_ms bigint, avg_ms double",
)
_TOTALS = ResultLayout(
    ("window_end_ms",),
    "window_end_ms bigint, pairs bigint, total_ms decimal(38), min_ms bigint, max_ms bigint, last_batch string",
)
# Target number of events from the larger log per batch join task. The hash table uses 200 bytes per client summary.
_EVENTS_PER_TASK = 100_000


def latency_job(
    run: Run,
    access: DataFrame,
    client: DataFrame,
    table: ResultStore,
    size_ms: int = WINDOW_MS,
) -> None:
    """Upsert minimum, maximum and mean latency per window into a result table.

    Each window holds running statistics that later pairs update. Late data is never dropped and windows never
    close, so the job can be drained and resumed at any time. Join state never expires, so it grows with the
    number of requests; use ``bounded_latency_job`` to run indefinitely.
    """
    totals = ResultTable(run.checkpoint / "latency-totals", _TOTALS)

    def write_batch(matches: DataFrame, batch: Batch) -> None:
        updated_totals = totals.accumulate(
            tumbling_aggregate(matches, size_ms, [], latency.latency_totals()),
            batch,
            pairs="old.pairs + new.pairs",
            total_ms="old.total_ms + new.total_ms",
            min_ms="least(old.min_ms, new.min_ms)",
            max_ms="greatest(old.max_ms, new.max_ms)",
        )
        table.upsert(latency.stats_by_end(updated_totals))

    run.start(
        "latency",
        _join_latency_totals(
            *_prepare_logs_for_join(run, "latency", access, client), size_ms
        ),
        batch_sink(write_batch),
    )


def latency_by_start_job(
    run: Run,
    access: DataFrame,
    client: DataFrame,
    output: Folder,
    size_ms: int = WINDOW_MS,
) -> None:
    """Append each window's statistics once, in the ``stats_by_start`` format, and print a preview of each batch.

    The watermark is applied after the join, on server time only, so client clock skew neither drops pairs nor
    advances it. Events are buffered in the join state, unless the job begins with a drain.
    """

    def write_and_preview(windows: DataFrame, batch: Batch) -> None:
        append_batch(windows, batch, output)
        preview(
            read_batches(output / batch.name, LATENCY_BY_START).orderBy(
                "window_start_ms"
            ),
            10,
        )

    name = "latency-by-start"
    requests, answers = _prepare_logs_for_join(run, name, access, client)
    matches = run.closing_join(
        name,
        partial(_join_latency_totals, size_ms=size_ms),
        requests=requests,
        answers=answers,
    )
    windows = tumbling_aggregate(
        run.closing_event_time(name, matches), size_ms, [], latency.latency_totals()
    )
    run.start(
        name, latency.stats_by_start(windows, size_ms), batch_sink(write_and_preview)
    )


def bounded_latency_job(
    run: Run,
    access: DataFrame,
    client: DataFrame,
    table: ResultStore,
    max_gap_ms: int = MAX_GAP_MS,
    size_ms: int = WINDOW_MS,
) -> None:
    """Write each window's latency once, over pairs at most ``max_gap_ms`` apart. Older events are evicted from state."""

    def write_batch(frames: DataFrame, _: Batch) -> None:
        table.upsert(
            aggregate_frame_windows(frames, max_gap_ms, size_ms).withColumn(
                "avg_ms", latency.mean_latency()
            )
        )

    events = run.closing_event_time(
        "bounded-latency",
        latency.filter_joinable_events(latency.union_logs(access, client)),
    )
    run.start(
        "bounded-latency",
        assign_frames(events, max_gap_ms, size_ms),
        batch_sink(write_batch),
    )


def report_unmatched_requests(
    run: Run,
    access: DataFrame,
    client: DataFrame,
    output: Folder,
    first_party_agent: str,
    max_gap_ms: int = MAX_GAP_MS,
    keep: Sequence[str] = ("url_path",),
) -> None:
    """Append requests from the first-party user agent that have no matching client event within ``max_gap_ms``."""

    def write_batch(frames: DataFrame, batch: Batch) -> None:
        with cached(unanswered_requests(frames, max_gap_ms)) as unmatched:
            if not unmatched.isEmpty():
                append_batch(unmatched, batch, output)

    first_party_requests = access.filter(col("user_agent") == first_party_agent)
    events = run.closing_event_time(
        "unanswered",
        latency.filter_joinable_events(
            latency.union_logs(first_party_requests, client, keep)
        ),
    )
    run.start(
        "unanswered",
        assign_frames(events, max_gap_ms, keep=keep),
        batch_sink(write_batch),
    )


def write_pairs(
    run: Run,
    access: DataFrame,
    client: DataFrame,
    sink: Sink,
    max_gap_ms: int | None = None,
    keep: Sequence[str] = (),
    hot_access: Sequence[str] = latency.PLACEHOLDER_IDS,
    hot_client: Sequence[str] = (),
) -> None:
    """Write each matched pair as soon as both of its events have arrived.

    Hot keys determine how the join state is partitioned, so the first run's are stored with the checkpoint and reused.
    """
    hot_keys = json.loads(
        run.checkpoint.remember(
            "pairs-hot-ids.json", json.dumps([hot_access, hot_client])
        )
    )
    if max_gap_ms is not None:
        access = run.event_time("pairs-access", access)
        client = run.event_time("pairs-client", client)
    run.start(
        "pairs",
        latency.correlate_requests(access, client, max_gap_ms, keep, *hot_keys),
        sink,
    )


def _prepare_logs_for_join(
    run: Run, name: str, access: DataFrame, client: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return latency.filter_joinable_events(
        run.timed(f"{name}-access", access)
    ), latency.filter_joinable_events(run.timed(f"{name}-client", client))


def _join_latency_totals(
    requests: DataFrame, answers: DataFrame, size_ms: int
) -> DataFrame:
    """Join the logs into partial ``latency_totals`` per window, each with a server time ``ts_ms`` in that window.

    Each task pre-aggregates its events to one summary per request ID and window. A normal key is then shuffled
    only once, for the join, and a hot key, known or not, adds only a few rows per task to the join.
    """
    windowed = requests.withColumn("window_end_ms", window_end(col("ts_ms"), size_ms))
    access_summaries = latency.summarise_per_partition(
        windowed, ["request_id", "window_end_ms"]
    ).drop("window_end_ms")
    client_summaries = latency.summarise_per_partition(answers, ["request_id"])
    if not answers.isStreaming:
        # A hash join avoids sorting both logs but cannot spill, so scale the partition count to bound partition size.
        num_partitions = max(requests.count(), answers.count()) // _EVENTS_PER_TASK + 1
        client_summaries = client_summaries.repartition(
            num_partitions, "request_id"
        ).hint("shuffle_hash")
    matched = latency.join_summaries(access_summaries, client_summaries)
    return matched.selectExpr(
        "request_id", "last_ms AS ts_ms", "pairs", "total_ms", "min_ms", "max_ms"
    )

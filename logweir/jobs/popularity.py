"""Streaming jobs that count requests. Each takes a stream of access events and starts one query in the run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from logweir.functions.times import MINUTE_MS, WINDOW_MS
from logweir.operators.popularity import popular_pages, sliding_popularity
from logweir.operators.sketches import (
    PATH_SUMMARY_SCHEMA,
    TRACKED_PATHS,
    summarise_paths,
    visitors_per_window,
)
from logweir.sources.results import (
    POPULAR,
    ResultLayout,
    ResultStore,
    ResultTable,
    upsert_sink,
)
from logweir.sources.versions import VersionedFolder, load_table
from logweir.storage import Folder
from logweir.streaming.event_time import tumbling_aggregate
from logweir.streaming.runs import Run
from logweir.streaming.sinks import Batch, Sink, batch_sink

CORRECTED_POPULAR = ResultLayout(
    POPULAR.keys, f"{POPULAR.schema}, first_hits bigint, writes int, last_batch string"
)


def popular_pages_job(
    run: Run, access: DataFrame, table: ResultStore, size_ms: int = WINDOW_MS
) -> None:
    """Upsert request counts per site section and window into a result table.

    Open windows hold a running count, which is updated until the watermark closes the window.
    """
    counts = popular_pages(run.event_time("popular", access), size_ms)
    run.start("popular", counts, upsert_sink(table), "update")


def write_final_popular_pages(
    run: Run, access: DataFrame, sink: Sink, size_ms: int = WINDOW_MS
) -> None:
    """Write request counts per site section and window once, when the window closes."""
    run.start(
        "final-popular",
        popular_pages(run.closing_event_time("final-popular", access), size_ms),
        sink,
    )


def count_requests(
    run: Run, access: DataFrame, sink: Sink, size_ms: int = WINDOW_MS
) -> None:
    """Write each window's request count once. Late rows are dropped and reported by the run."""
    events = run.closing_event_time("requests", access)
    run.start(
        "requests",
        tumbling_aggregate(events, size_ms, [], [count("*").alias("requests")]),
        sink,
    )


def sliding_popular_pages(
    run: Run,
    access: DataFrame,
    sink: Sink,
    size_ms: int = MINUTE_MS,
    slide_ms: int = WINDOW_MS,
) -> None:
    """Write request counts per section over event-time windows of ``size_ms`` that slide by ``slide_ms``."""
    run.start(
        "sliding",
        sliding_popularity(
            run.closing_event_time("sliding", access), size_ms, slide_ms
        ),
        sink,
    )


def count_visitors(
    run: Run, access: DataFrame, sink: Sink, size_ms: int = WINDOW_MS
) -> None:
    """Write each window's request count and approximate distinct visitor count once."""
    run.start(
        "visitors",
        visitors_per_window(run.closing_event_time("visitors", access), size_ms),
        sink,
    )


def upsert_popular_pages(
    run: Run, access: DataFrame, table: ResultTable, size_ms: int = WINDOW_MS
) -> None:
    """Publish counts immediately and update them as requests arrive, no matter how late.

    The table (layout ``CORRECTED_POPULAR``) is the only state, so windows never need to be closed. It also
    records each count's initial value (``first_hits``) and number of ``writes``.
    """

    def upsert_batch(events: DataFrame, batch: Batch) -> None:
        counts = popular_pages(events, size_ms).selectExpr(
            "*", "hits AS first_hits", "1 AS writes"
        )
        table.accumulate(
            counts,
            batch,
            hits="old.hits + new.hits",
            first_hits="old.first_hits",
            writes="old.writes + 1",
        )

    run.start(
        "corrections",
        run.timed("corrections", access).select("ts_ms", "url_path"),
        batch_sink(upsert_batch),
    )


def track_heavy_paths(
    run: Run, access: DataFrame, summary_dir: Folder, capacity: int = TRACKED_PATHS
) -> None:
    """Maintain a bounded-size summary that ``heavy_paths`` uses to find the most requested paths so far."""
    versions = VersionedFolder(summary_dir)

    def update_summary(events: DataFrame, batch: Batch) -> None:
        previous = read_path_summary(summary_dir) if versions.numbers() else None
        if previous is None or previous.select("last_batch").first()[0] != batch.name:
            summary = summarise_paths(events, previous, capacity)
            versions.save(summary.withColumn("last_batch", lit(batch.name)))

    run.start("heavy-paths", access.select("url_path"), batch_sink(update_summary))


def read_path_summary(summary_dir: Folder) -> DataFrame:
    """Read the latest summary written by ``track_heavy_paths``."""
    return load_table(summary_dir.create(), f"{PATH_SUMMARY_SCHEMA}, last_batch string")

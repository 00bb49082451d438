"""Start streaming queries from checkpoints and manage their lifecycle."""

import logging
from collections import Counter
from collections.abc import Callable, Iterable
from enum import StrEnum
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, raise_error, when
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import SECOND_MS
from logweir.session import is_local, scoped_defaults
from logweir.storage import Folder
from logweir.streaming.event_time import (
    WATERMARK_DELAY_MS,
    EVENT_TIME_LIMIT_MS,
    format_duration,
    with_event_time,
)
from logweir.streaming.sinks import ParquetSink, Sink, read_batches

log = logging.getLogger(__name__)

TRIGGER_INTERVAL_MS = 120 * SECOND_MS

# Beyond this, window ends and timestamp differences can overflow 64 bits.
ARITHMETIC_LIMIT_MS = 2**62 - 1

_STREAMING = "spark.sql.streaming"
_STATE_SETTINGS = {
    # Keep state on the executors' disks and upload only the changes at each checkpoint.
    f"{_STREAMING}.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STREAMING}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would add a lookup to every write.
    f"{_STREAMING}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition for both sides of a join, instead of four.
    f"{_STREAMING}.join.stateFormatVersion": "3",
    # Merge session windows before the shuffle to reduce skew from hot keys.
    f"{_STREAMING}.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On a mounted file system, Hadoop already writes checksums and the default file manager forks for each rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    f"{_STREAMING}.checkpoint.fileChecksum.enabled": "false",
    f"{_STREAMING}.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class RunMode(StrEnum):
    """Controls when a streaming run terminates.

    ``live``      run indefinitely, with one micro-batch and checkpoint per trigger interval
    ``catch-up``  process the available input and stop; open windows stay in the checkpoint for the next run
    ``drain``     like ``catch-up``, but the input is complete, so open windows are also closed and written

    The last two process the backlog as one micro-batch, so none of it is treated as late. If a source is
    rate limited they use several micro-batches, and the watermark advances between them as in a live run.
    """

    LIVE = "live"
    CATCH_UP = "catch-up"
    DRAIN = "drain"


def run_checkpointed(
    stream: DataFrame,
    sink: Sink,
    checkpoint: Folder,
    interval_ms: int | None = TRIGGER_INTERVAL_MS,
    output_mode: str = "append",
    flush: bool = True,
) -> StreamingQuery:
    """Start or resume a query from its checkpoint. Without an interval, it processes the available input and stops.

    Settings not configured on the session get defaults tuned for large state. If ``flush`` is false, windows
    closed by the last micro-batch are not written until the query is next started.
    """
    spark = stream.sparkSession
    defaults = dict(_STATE_SETTINGS)
    if checkpoint.scheme == "file":
        defaults |= _MOUNTED_CHECKPOINT_SETTINGS
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if output_mode == "update" or not flush:
        # A no-data micro-batch has no updates to write, and the next batch evicts closed windows anyway.
        defaults[f"{_STREAMING}.noDataMicroBatches.enabled"] = "false"

    trigger = (
        {"availableNow": True}
        if interval_ms is None
        else {"processingTime": format_duration(interval_ms)}
    )
    writer = (
        sink(stream, checkpoint)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
    )
    with scoped_defaults(spark, defaults):
        return writer.trigger(**trigger).start()


class Run:
    """Manages an application's streaming queries, each with a named checkpoint under a common folder.

    Exiting the ``with`` block waits for all queries to terminate. If one fails, the others are stopped.
    """

    def __init__(
        self,
        checkpoint: Folder,
        mode: RunMode = RunMode.DRAIN,
        delay_ms: int = WATERMARK_DELAY_MS,
        interval_ms: int = TRIGGER_INTERVAL_MS,
    ):
        self.spark = checkpoint.spark
        self.checkpoint = checkpoint
        self.mode = RunMode(mode)
        self.delay_ms = delay_ms
        self.queries: dict[str, StreamingQuery] = {}
        self.dropped_late: Counter[str] = Counter()
        self.set_aside: Counter[str] = Counter()
        self._interval_ms = interval_ms if self.mode is RunMode.LIVE else None
        self._reported_batch: dict[str, int] = {}
        self._finished: set[str] = set()
        self._overflowing: dict[str, DataFrame] = {}
        self._unsent_notices: dict[str, Folder] = {}
        self._starters: dict[str, Callable[..., StreamingQuery]] = {}
        self._closing: set[str] = set()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            if exc_type is None:
                self._wait(self.queries)
        finally:
            self.stop()

    def start(
        self, name: str, stream: DataFrame, sink: Sink, output_mode: str = "append"
    ) -> None:
        if name in self.queries:
            raise ValueError(f"this run already has a query named {name!r}")
        start_query = partial(
            run_checkpointed,
            stream,
            sink,
            self.checkpoint / name,
            self._interval_ms,
            output_mode,
        )
        self._starters[name] = start_query
        self.queries[name] = start_query(flush=name not in self._unsent_notices)

    def settle(self, *names: str) -> None:
        """Wait for the named queries (default: all) to finish so others can read their output. No-op in live mode."""
        if self.mode is not RunMode.LIVE:
            self._wait(names or self.queries)

    def timed(
        self, name: str, events: DataFrame, limit_ms: int = ARITHMETIC_LIMIT_MS
    ) -> DataFrame:
        """Return the events whose ``ts_ms`` is non-null and within ``limit_ms`` of the epoch.

        Out-of-range rows would overflow and fail the stream on every retry. They are written to the Parquet table
        ``quarantine(name)``, and their count is added to ``set_aside`` and logged. The quarantine query starts
        only once such a row has been seen.
        """
        out_of_range = ~col("ts_ms").between(-limit_ms, limit_ms)
        self._overflowing[name] = events.filter(out_of_range)
        if self.quarantine(name).exists():
            self._start_quarantine(name)
        return events.observe(name, count_if(out_of_range).alias("overflowing")).filter(
            ~out_of_range
        )

    def quarantine(self, name: str) -> Folder:
        return self.checkpoint / "quarantine" / name

    def event_time(self, name: str, events: DataFrame) -> DataFrame:
        """Filter events with ``timed``, then apply ``with_event_time`` using this run's watermark delay."""
        return with_event_time(
            self.timed(name, events, EVENT_TIME_LIMIT_MS), delay_ms=self.delay_ms
        )

    def closing_event_time(self, name: str, events: DataFrame) -> DataFrame:
        """Add ``event_time`` for the query ``name``, which writes each window once, when it closes.

        In drain mode the query reads all input before the remaining windows are closed. This is irreversible:
        draining again is a no-op, and fails without consuming anything if there is new input.
        """
        events = self.timed(name, events, EVENT_TIME_LIMIT_MS)
        sentinel_dir = (self.checkpoint / f"{name}-end-of-input").create()
        if sentinel_dir.names():
            events = self._refusing(name, events)
        elif self.mode is RunMode.DRAIN:
            self._unsent_notices[name] = sentinel_dir
        return with_event_time(
            events,
            "ts_ms",
            self.delay_ms,
            self.spark.readStream.text(sentinel_dir.path),
        )

    def closing_join(
        self, name: str, join_fn: Callable[..., DataFrame], **inputs: DataFrame
    ) -> DataFrame:
        """Inner join ``timed`` streams with ``join_fn``, for a query ``name`` that uses ``closing_event_time``.

        A stream-stream join keeps every row in state to match later input, which a query first started in drain
        mode never receives. Its inputs are therefore fully materialized and joined once as a stateless batch join.
        A run that stops before the join output is written can be resumed in any mode; after that, the query is
        considered drained.
        """
        backlog_dir = self.checkpoint / f"{name}-backlog"
        joined_dir = backlog_dir / "joined"
        if joined_dir.exists():
            inputs = {
                side: self._refusing(name, events) for side, events in inputs.items()
            }
        elif self.mode is not RunMode.DRAIN or (self.checkpoint / name).exists():
            return join_fn(**inputs)

        sinks = {side: ParquetSink((backlog_dir / side).create()) for side in inputs}
        for side, events in inputs.items():
            self.start(f"{name}-{side}", events, sinks[side])
        self.settle(*(f"{name}-{side}" for side in inputs))
        joined_df = join_fn(**{side: sink.read() for side, sink in sinks.items()})
        if not joined_dir.exists():
            with backlog_dir.staging() as staging_dir:
                joined_df.write.parquet(staging_dir.path)
                staging_dir.publish(joined_dir)
        return read_batches(joined_dir, joined_df.schema, streaming=True)

    def stop(self) -> None:
        self._unsent_notices.clear()
        self._overflowing.clear()
        for query in self.queries.values():
            query.stop()

    def _refusing(self, name: str, events: DataFrame) -> DataFrame:
        """Guard the input of a drained query so that any new event raises an error."""
        error_message = (
            f"{name} was drained and can take no further input; use a new checkpoint"
        )
        if self.mode is not RunMode.DRAIN:
            raise ValueError(error_message)
        return events.filter(
            when(col("ts_ms").isNotNull(), raise_error(error_message)).otherwise(True)
        )

    def _wait(self, names: Iterable[str]) -> None:
        while running := [name for name in names if name not in self._finished]:
            for name in running:
                terminated = self.queries[name].awaitTermination(timeout=1)
                self._report(name)
                if terminated:
                    self._follow_up(name)

    def _follow_up(self, name: str) -> None:
        """Restart a draining query that has consumed its input to close its windows; otherwise mark it finished."""
        if sentinel_dir := self._unsent_notices.pop(name, None):
            sentinel_dir.remember("notice", "end of input\n")
            self._closing.add(name)
            self.queries[name] = self._starters[name]()
            return
        self._finished.add(name)
        if name in self._closing and any(
            progress.numInputRows for progress in self.queries[name].recentProgress[1:]
        ):
            raise RuntimeError(
                f"input arrived while {name} closed its windows; repeat it with a new checkpoint"
            )

    def _report(self, name: str) -> None:
        for progress in self.queries[name].recentProgress:
            if (
                not progress.numInputRows
                or progress.batchId <= self._reported_batch.get(name, -1)
            ):
                continue
            self._reported_batch[name] = progress.batchId
            # Spark counts late rows after partial aggregation, so this is a lower bound.
            if dropped_count := sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                self.dropped_late[name] += dropped_count
                log.warning(
                    "%s dropped at least %d late rows in batch %d",
                    name,
                    dropped_count,
                    progress.batchId,
                )
            for source, metrics in progress.observedMetrics.items():
                if overflow_count := metrics.asDict().get("overflowing"):
                    self.set_aside[source] += overflow_count
                    log.warning(
                        "%d rows with impossible times go to %s",
                        overflow_count,
                        self.quarantine(source).path,
                    )
                    self._start_quarantine(source)

    def _start_quarantine(self, name: str) -> None:
        if (quarantined_df := self._overflowing.pop(name, None)) is not None:
            self.start(
                f"{name}-quarantine",
                quarantined_df,
                ParquetSink(self.quarantine(name).create()),
            )

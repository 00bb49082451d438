"""Streaming jobs that score requests. Each takes a stream of access events and starts one query in the run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logweir.detection.bayes import NaiveBayes
from logweir.detection.scoring import malicious_counts, score_requests
from logweir.detection.tree_table import AnyTree
from logweir.functions.times import SECOND_MS, WINDOW_MS
from logweir.operators.sessions import bursts
from logweir.sources.results import ResultStore, upsert_sink
from logweir.streaming.event_time import (
    EVENT_TIME,
    EVENT_TIME_LIMIT_MS,
    with_event_time,
)
from logweir.streaming.runs import Run
from logweir.streaming.sinks import Sink


def malicious_access_job(
    run: Run,
    access: DataFrame,
    tree: AnyTree,
    table: ResultStore,
    threshold: float = 0.5,
    complete_only: bool = False,
    size_ms: int = WINDOW_MS,
) -> None:
    """Upsert total and flagged request counts per window into a result table.

    An open window has partial counts, which are updated until the watermark closes it.
    """
    timestamped = run.timed("malicious", access, EVENT_TIME_LIMIT_MS)
    scored = score_requests(timestamped, tree, threshold, complete_only).select(
        "ts_ms", "malicious"
    )
    counts = malicious_counts(with_event_time(scored, delay_ms=run.delay_ms), size_ms)
    run.start("malicious", counts, upsert_sink(table), "update")


def alert_on_bursts(
    run: Run,
    access: DataFrame,
    tree: AnyTree,
    sink: Sink,
    gap_ms: int = 30 * SECOND_MS,
    at_least: int = 5,
) -> None:
    """Write one alert for each burst of flagged requests from an IP address, once the burst has ended."""
    scored = score_requests(access.filter("ip IS NOT NULL"), tree).select(
        "ip", "ts_ms", "malicious"
    )
    # Referencing the event-time column blocks predicate pushdown past the watermark, so benign traffic also closes bursts.
    flagged = run.closing_event_time("bursts", scored).filter(
        f"malicious = 1 OR {EVENT_TIME} IS NULL"
    )
    run.start(
        "bursts",
        bursts(flagged, "ip", gap_ms, at_least).withColumnRenamed("events", "flagged"),
        sink,
    )


def score_with_bayes(
    run: Run,
    access: DataFrame,
    model: NaiveBayes,
    sink: Sink,
    passthrough_cols: Sequence[str],
) -> None:
    """Score each request and write its ``passthrough_cols``, probability and prediction."""
    run.start(
        "bayes",
        model.score(access).select(*passthrough_cols, "probability", "malicious"),
        sink,
    )

"""A streaming scoring job that continuously retrains its decision tree on recent traffic."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, percentile, when

from logweir.detection.features import (
    FEATURE_SOURCES,
    TIMELESS_FEATURES,
    TREE_FEATURES,
    tree_feature_column,
)
from logweir.detection.growing import fit_cells
from logweir.detection.labels import SEED, label_counts, risk_score, add_weak_labels
from logweir.detection.scoring import flags_cell
from logweir.detection.tree import Tree
from logweir.functions.times import HOUR_MS, window_end, window_key_columns
from logweir.sources.results import MALICIOUS, ResultLayout, ResultTable
from logweir.sources.versions import VersionedFolder, load_table
from logweir.streaming.runs import Run
from logweir.streaming.sinks import Batch, batch_sink

log = logging.getLogger(__name__)

RETRAINED_COUNTS = ResultLayout(
    MALICIOUS.keys,
    f"{MALICIOUS.schema}, first_model int, last_model int, last_batch string",
)


def score_and_retrain(
    run: Run,
    access: DataFrame,
    initial_tree: Tree,
    table: ResultTable,
    trusted_agent: str,
    horizon_ms: int = 2 * HOUR_MS,
    min_rows: int = 200,
    seed: int = SEED,
) -> None:
    """Count flagged requests per window, retraining the tree between micro-batches.

    Each batch is weakly labelled. The next batch's model is trained on the last ``horizon_ms`` of labels, so no
    model scores its own training data. With fewer than ``min_rows`` labels, the previous model is kept and a
    warning is logged. Model version N is trained for batch N and saved with the checkpoint, so a replayed batch
    uses the same model and is counted only once.

    The table (layout ``RETRAINED_COUNTS``) also records the first and last model version used for each window.
    Late requests are never dropped.
    """
    models, history = (
        VersionedFolder(run.checkpoint / name)
        for name in ("retrain-models", "retrain-cells")
    )
    if not models.numbers():
        models.save(initial_tree.to_table(run.spark), number=0)

    def process_batch(events: DataFrame, batch: Batch) -> None:
        cells = _build_labelled_cells(events, trusted_agent, seed).withColumn(
            "batch", lit(batch.number)
        )
        if (prev_version := history.latest(up_to=batch.number - 1)) is not None:
            recent_cells = _filter_to_horizon(
                load_table(history.at(prev_version), cells.schema), horizon_ms, min_rows
            )
            _retrain(recent_cells, models, batch.number, min_rows)
            cells = cells.union(recent_cells)
        if not history.at(batch.number).exists():
            history.save(cells, number=batch.number)
        batch_cells = load_table(history.at(batch.number), cells.schema).filter(
            col("batch") == batch.number
        )
        model_version = models.latest(up_to=batch.number)
        table.accumulate(
            _count_flagged(
                batch_cells, Tree.load(models.at(model_version)), model_version
            ),
            batch,
            requests="old.requests + new.requests",
            flagged="old.flagged + new.flagged",
            first_model="old.first_model",
            last_model="new.last_model",
        )

    run.start(
        "retrain",
        run.timed("retrain", access).select("request_id", *FEATURE_SOURCES),
        batch_sink(process_batch),
    )


def _build_labelled_cells(
    events: DataFrame, trusted_agent: str, seed: int
) -> DataFrame:
    """Aggregate label counts per window and feature combination, which is all that scoring and training need."""
    keyed = events.withColumn("key", concat_ws(" ", "request_id", "ts_ms"))
    labelled = add_weak_labels(risk_score(keyed, trusted_agent), "key", seed)
    feature_cols = (tree_feature_column(name).alias(name) for name in TREE_FEATURES)
    return labelled.groupBy(
        window_end(col("ts_ms")).alias("window_end_ms"), *feature_cols
    ).agg(*label_counts())


def _filter_to_horizon(cells: DataFrame, horizon_ms: int, min_rows: int) -> DataFrame:
    """Filter cells to the horizon around the current event time.

    That time is the median over the latest batches that together hold ``min_rows`` rows. The median is robust to
    a few bad timestamps, and after a whole batch of them it recovers with the next batch.
    """
    window_end_ms = col("window_end_ms")
    row_count = col("count0") + col("count1")
    first_batch, total_rows = 0, 0
    for first_batch, batch_rows in sorted(
        cells.groupBy("batch").agg(F.sum(row_count)).collect(), reverse=True
    ):
        if (total_rows := total_rows + batch_rows) >= min_rows:
            break
    is_recent = col("batch") >= first_batch
    now_ms = int(
        cells.filter(is_recent)
        .agg(percentile(window_end_ms, 0.5, row_count))
        .first()[0]
        or 0
    )
    return cells.filter(
        (window_end_ms > now_ms - horizon_ms)
        & (is_recent | (window_end_ms <= now_ms + horizon_ms))
    )


def _retrain(
    recent_cells: DataFrame, models: VersionedFolder, batch_id: int, min_rows: int
) -> None:
    if models.at(batch_id).exists():
        return
    complete_cells = recent_cells.dropna(subset=list(TIMELESS_FEATURES))
    n_rows = complete_cells.agg(F.sum(col("count0") + col("count1"))).first()[0] or 0
    if n_rows >= max(min_rows, 1):
        models.save(
            fit_cells(complete_cells, TIMELESS_FEATURES).to_table(
                recent_cells.sparkSession
            ),
            number=batch_id,
        )
    else:
        log.warning(
            "batch %d keeps the old model: there are %d recent labels, not %d",
            batch_id,
            n_rows,
            min_rows,
        )


def _count_flagged(cells: DataFrame, tree: Tree, model_version: int) -> DataFrame:
    requests = col("count0") + col("count1")
    return cells.groupBy(*window_key_columns(col("window_end_ms"))).agg(
        F.sum(requests).alias("requests"),
        F.sum(when(flags_cell(tree), requests).otherwise(0)).alias("flagged"),
        lit(model_version).alias("first_model"),
        lit(model_version).alias("last_model"),
    )

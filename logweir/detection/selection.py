"""Model selection for tree depth and features. Samples are scanned once; all trials reuse the aggregated cells."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode

from logweir.detection.features import TIMELESS_FEATURES, TREE_FEATURES
from logweir.detection.growing import MAX_DEPTH, aggregate_feature_cells, fit_cells
from logweir.detection.labels import SEED, NoTrainingRows
from logweir.detection.scoring import flags_cell
from logweir.detection.tree import ALWAYS, Tree
from logweir.functions.chance import random_bucket
from logweir.operators.frames import cached
from logweir.session import create_small_dataframe

FEATURE_SETS = {"with_time": TREE_FEATURES, "without_time": TIMELESS_FEATURES}

_BASELINE_TREE = Tree([(1, 0, 0, ALWAYS, 0.0, 1, 0)])

_DEPTH_REPORT_SCHEMA = (
    "max_depth int, fold int, test_rows bigint, accuracy double, is_best boolean"
)
_HOLDOUT_REPORT_SCHEMA = (
    "feature_set string, train_rows bigint, test_rows bigint, baseline_accuracy double, positives bigint, "
    "accuracy double"
)


class _ConfusionCounts(NamedTuple):
    """Test row counts per label, with a tree's false positives (``false_alarms``) and true positives (``hits``)."""

    benign: int
    malicious: int
    false_alarms: int
    hits: int

    @property
    def rows(self) -> int:
        return self.benign + self.malicious

    @property
    def correct(self) -> int:
        return self.benign - self.false_alarms + self.hits

    def share(self, count: int) -> float | None:
        return count / self.rows if self.rows else None


def cross_validate_depth(
    samples: DataFrame,
    key_column: str,
    depths: Sequence[int] = (2, 5, 15),
    num_folds: int = 3,
    seed: int = SEED,
) -> tuple[DataFrame, Tree | None]:
    """Cross-validate tree depths. Return the accuracy per depth and fold, and the best tree refit on all rows.

    A shallower tree is a truncation of a deeper one, so each fold is trained only once. Ties go to the smaller
    depth. With no training rows, every row is predicted benign and the returned tree is None.
    """
    with_fold_df = samples.withColumn(
        "fold", random_bucket(col(key_column), num_folds, "fold", seed)
    )
    with cached(aggregate_feature_cells(with_fold_df, keys=["fold"])) as cells:

        def evaluate_fold(fold: int) -> dict[int, _ConfusionCounts]:
            deepest_tree = (
                _fit_or_none(
                    cells.filter(col("fold") != fold), TREE_FEATURES, max(depths)
                )
                or _BASELINE_TREE
            )
            confusion_counts = _evaluate_trees(
                cells.filter(col("fold") == fold),
                [deepest_tree.limited(depth) for depth in depths],
            )
            return dict(zip(depths, confusion_counts, strict=True))

        fold_results = _run_trials_concurrently(
            samples.sparkSession, evaluate_fold, range(num_folds)
        )
        scores = {
            depth: sum(
                Fraction(r[depth].correct, r[depth].rows or 1) for r in fold_results
            )
            for depth in sorted(depths)
        }
        best_depth = max(scores, key=scores.get)
        tree = _fit_or_none(cells, TREE_FEATURES, best_depth)
    report_rows = [
        (depth, fold, counts.rows, counts.share(counts.correct), depth == best_depth)
        for fold, fold_result in enumerate(fold_results)
        for depth, counts in fold_result.items()
    ]
    return (
        create_small_dataframe(samples.sparkSession, report_rows, _DEPTH_REPORT_SCHEMA),
        tree,
    )


def evaluate_time_holdout(
    samples: DataFrame, cutoff_ms: int, max_depth: int | None = MAX_DEPTH
) -> DataFrame:
    """Train on rows before ``cutoff_ms`` and test on the rest, for the ``with_time`` and ``without_time`` feature sets."""
    with cached(
        aggregate_feature_cells(
            samples.withColumn("is_test", col("ts_ms") >= cutoff_ms), keys=["is_test"]
        )
    ) as cells:

        def evaluate_feature_set(name: str) -> tuple:
            tree = _fit_or_none(
                cells.filter("NOT is_test"), FEATURE_SETS[name], max_depth
            )
            (counts,) = _evaluate_trees(
                cells.filter("is_test"), [tree or _BASELINE_TREE]
            )
            train_rows = tree.training_rows if tree else 0
            positives = counts.false_alarms + counts.hits
            return (
                name,
                train_rows,
                counts.rows,
                counts.share(counts.benign),
                positives,
                counts.share(counts.correct),
            )

        report_rows = _run_trials_concurrently(
            samples.sparkSession, evaluate_feature_set, FEATURE_SETS
        )
    return create_small_dataframe(
        samples.sparkSession, report_rows, _HOLDOUT_REPORT_SCHEMA
    )


def _fit_or_none(
    cells: DataFrame, features: Sequence[str], max_depth: int | None
) -> Tree | None:
    try:
        return fit_cells(cells, features, max_depth)
    except NoTrainingRows:
        return None


def _evaluate_trees(cells: DataFrame, trees: list[Tree]) -> list[_ConfusionCounts]:
    predictions_df = cells.select(
        "count0",
        "count1",
        posexplode(array(*map(flags_cell, trees))).alias("tree", "flags"),
    )
    flagged_sums = (
        expr(f"sum(IF(flags, {column}, 0))") for column in ("count0", "count1")
    )
    totals_df = predictions_df.groupBy("tree").agg(
        F.sum("count0"), F.sum("count1"), *flagged_sums
    )
    counts_by_tree = {tree_idx: counts for tree_idx, *counts in totals_df.collect()}
    return [
        _ConfusionCounts(*counts_by_tree.get(tree_idx, (0, 0, 0, 0)))
        for tree_idx in range(len(trees))
    ]


def _run_trials_concurrently(
    spark: SparkSession, trial_fn: Callable, trial_args: Iterable
) -> list:
    """Run the trials' Spark jobs concurrently, since the final stages of training a tree use only a few tasks."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(trial_fn), arg)
            for arg in trial_args
        ]
    return [future.result() for future in futures]

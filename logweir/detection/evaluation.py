"""Classifier evaluation metrics for labelled requests."""

from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from logweir.detection.bayes import NaiveBayes
from logweir.detection.labels import label_counts
from logweir.detection.scoring import predict
from logweir.detection.tree import Tree
from logweir.session import create_small_dataframe
from logweir.storage import Folder

Model = TypeVar("Model", Tree, NaiveBayes)


class Evaluation(NamedTuple):
    """Number of rows predicted malicious and overall accuracy (None if no rows were scored)."""

    positives: int
    accuracy: float | None


def persist_model(model: Model, folder: Folder) -> Model:
    """Save and reload a model, so the returned copy matches what a scoring job will load."""
    model.save(folder)
    return type(model).load(folder)


def evaluate(predictions: DataFrame) -> Evaluation:
    """Evaluate the ``prediction`` column against the ``malicious`` label."""
    return Evaluation(
        *confusion_matrix(predictions).select(*Evaluation._fields).first()
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return one row with confusion matrix counts, accuracy and the baseline accuracy of always predicting benign.

    Rows with a null prediction are counted as ``unscored`` and excluded from all other metrics.
    """
    return predictions.selectExpr(
        "count_if(prediction IS NULL) AS unscored",
        "count_if(prediction = 1 AND malicious = 1) AS true_pos",
        "count_if(prediction = 1 AND malicious = 0) AS false_pos",
        "count_if(prediction = 0 AND malicious = 0) AS true_neg",
        "count_if(prediction = 0 AND malicious = 1) AS false_neg",
    ).selectExpr(
        "*",
        "true_pos + false_pos AS positives",
        "try_divide(true_pos + true_neg, true_pos + false_pos + true_neg + false_neg) AS accuracy",
        "try_divide(false_pos + true_neg, true_pos + false_pos + true_neg + false_neg) AS baseline_accuracy",
    )


def count_labels_per_leaf(samples: DataFrame, tree: Tree) -> DataFrame:
    """Count samples per label (``seen0`` and ``seen1``) for each ``leaf_id`` with at least one sample."""
    return (
        predict(samples, tree)
        .filter("leaf_id IS NOT NULL")
        .groupBy("leaf_id")
        .agg(*label_counts("seen"))
    )


def threshold_sweep(samples: DataFrame, tree: Tree, step_pct: int = 5) -> DataFrame:
    """Compute precision, recall and false positive rate at thresholds from 0% to 100% in steps of ``step_pct``."""
    leaves = create_small_dataframe(
        samples.sparkSession,
        [(leaf.node_id, leaf.count0, leaf.count1) for leaf in tree.leaves],
        "leaf_id bigint, count0 bigint, count1 bigint",
    )
    return (
        leaves.join(count_labels_per_leaf(samples, tree), "leaf_id", "left")
        .fillna(0)
        .selectExpr("*", f"explode(sequence(0, 100, {step_pct})) AS threshold_pct")
        .selectExpr("*", "100 * count1 > threshold_pct * (count0 + count1) AS flags")
        .groupBy("threshold_pct")
        .agg(
            expr("sum(IF(flags, seen1, 0)) AS true_pos"),
            expr("sum(IF(flags, seen0, 0)) AS false_pos"),
            F.sum("seen0").alias("seen0"),
            F.sum("seen1").alias("seen1"),
        )
        .selectExpr(
            "threshold_pct",
            "true_pos + false_pos AS flagged",
            "true_pos",
            "try_divide(true_pos, true_pos + false_pos) AS flag_precision",
            "try_divide(true_pos, seen1) AS flag_recall",
            "try_divide(false_pos, seen0) AS false_alarm_rate",
        )
    )

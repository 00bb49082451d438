"""Batch jobs that build a training set and fit models to it."""

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from logweir.detection.bayes import NaiveBayes, train_naive_bayes
from logweir.detection.evaluation import Evaluation, evaluate, persist_model
from logweir.detection.features import BAYES_FEATURES, TREE_FEATURES, has_features
from logweir.detection.growing import aggregate_feature_cells, grow_tree, train_tree
from logweir.detection.labels import (
    SEED,
    NoTrainingRows,
    mark_test_rows,
    risk_score,
    add_weak_labels,
)
from logweir.detection.scoring import predict
from logweir.detection.tree import NODE_SCHEMA
from logweir.detection.tree_table import AnyTree
from logweir.operators.frames import cached, number_duplicates
from logweir.operators.records import encode_record, json_object
from logweir.schemas import LABELLED_ACCESS, Field, with_ids
from logweir.session import create_small_dataframe
from logweir.sources.datasets import JsonDataset
from logweir.sources.dumps import read_event_dump
from logweir.sources.versions import VersionedFolder, save_lines_by_output, save_table
from logweir.storage import Folder

SAMPLE = with_ids(LABELLED_ACCESS, "sample_id")

# A sample plus the risk score and random draw that explain its weak label.
WEAK_SAMPLE = (
    *SAMPLE,
    Field("risk_score", "risk_score", "int"),
    Field("draw", "draw", "int"),
)

# Stored alongside the model's table. The leading underscore makes Spark's readers skip it.
_EVALUATION_FILE = "_evaluation.json"


class TrainingResult(NamedTuple):
    """The model reloaded from storage, its predictions for all rows (with ``is_test``), and its test-set evaluation.

    If there was no training data, ``model`` is None, no model is saved, and any predictions are null.
    """

    model: AnyTree | NaiveBayes | None
    predictions: DataFrame
    evaluation: Evaluation


def label_event_dump(
    dump: Folder,
    output: Folder,
    trusted_agent: str,
    seed: int = SEED,
    numbered: bool = False,
) -> DataFrame:
    """Weakly label a dump of the access topic, and return the samples as written to ``output/samples``.

    Lines that are neither a notice nor a JSON object go to ``output/rejected``. The line id is used as
    ``sample_id``, so each duplicate line gets its own random draw.
    """
    events = read_event_dump(dump, numbered).withColumn("sample_id", col("line_id"))
    is_valid = col("reason").isNull()
    error_record = json_object("line_id", "reason", "line_text")
    records = add_weak_labels(
        risk_score(events, trusted_agent), "sample_id", seed
    ).select(
        when(is_valid, "samples").otherwise("rejected").alias("output"),
        when(is_valid, encode_record(WEAK_SAMPLE))
        .otherwise(error_record)
        .alias("value"),
    )
    save_lines_by_output(records, output, ["samples", "rejected"])
    return JsonDataset(output / "samples", WEAK_SAMPLE).load()


def load_samples(folder: Folder, arrays: bool = False) -> DataFrame:
    """Load a training set from JSON files, generating any missing ``sample_id``. Duplicates get distinct ids."""
    samples = JsonDataset(folder, SAMPLE, arrays).load()
    missing_ids = number_duplicates(samples.filter("sample_id IS NULL"))
    backfilled = missing_ids.withColumn(
        "sample_id", xxhash64(encode_record(SAMPLE), "copy")
    ).drop("copy")
    return samples.filter("sample_id IS NOT NULL").union(backfilled)


def split_samples(
    samples: DataFrame, output: Folder, test_fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Write a train/test split to the partitions ``is_test=false`` and ``is_test=true``."""
    return save_table(
        mark_test_rows(samples, "sample_id", test_fraction, seed), output, "is_test"
    )


def train_tree_job(
    samples: DataFrame,
    model_folder: Folder,
    seed: int = SEED,
    fit: Callable[[DataFrame], AnyTree] = train_tree,
) -> TrainingResult:
    """Hold out 10% of the complete samples, fit a tree to the rest, save it and evaluate the saved model."""
    split_df = mark_test_rows(
        samples.filter(has_features(TREE_FEATURES)), "sample_id", seed=seed
    )
    try:
        tree = persist_model(fit(split_df.filter("NOT is_test")), model_folder)
    except NoTrainingRows:
        return _untrained_result(split_df)
    return _evaluate_and_save(tree, model_folder, predict(split_df, tree))


def train_bayes_job(
    samples: DataFrame, model_folder: Folder, seed: int = SEED
) -> TrainingResult:
    """Train, save and evaluate a categorical naive Bayes model, holding out 10% of the complete samples."""
    split_df = mark_test_rows(
        samples.filter(has_features(BAYES_FEATURES)), "sample_id", seed=seed
    )
    if split_df.filter("NOT is_test").isEmpty():
        return _untrained_result(split_df)
    model = persist_model(
        train_naive_bayes(split_df.filter("NOT is_test")), model_folder
    )
    return _evaluate_and_save(model, model_folder, model.score(split_df, "prediction"))


def grow_full_tree(samples: DataFrame, model_folder: Folder) -> DataFrame:
    """Grow a tree without a depth limit. Executors write the node table, so it can be arbitrarily large.

    If there are no usable samples, return an empty table and save nothing.
    """
    with cached(aggregate_feature_cells(samples)) as cells:
        try:
            return save_table(grow_tree(cells), model_folder)
        except NoTrainingRows:
            return create_small_dataframe(samples.sparkSession, [], NODE_SCHEMA)


def load_evaluation(model_folder: Folder) -> Evaluation | None:
    """Load the evaluation of the folder's current model, or return None if no training job has finished there."""
    report = VersionedFolder(model_folder).current() / _EVALUATION_FILE
    return Evaluation(**json.loads(report.read_text())) if report.exists() else None


def _untrained_result(split_df: DataFrame) -> TrainingResult:
    unscored = split_df.selectExpr(
        "*", "double(NULL) AS probability", "int(NULL) AS prediction"
    )
    return TrainingResult(None, unscored, Evaluation(0, None))


def _evaluate_and_save(
    model: AnyTree | NaiveBayes, model_folder: Folder, predictions: DataFrame
) -> TrainingResult:
    evaluation = evaluate(predictions.filter("is_test"))
    VersionedFolder(model_folder).current().remember(
        _EVALUATION_FILE, json.dumps(evaluation._asdict())
    )
    return TrainingResult(model, predictions, evaluation)

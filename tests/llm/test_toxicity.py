"""Tests for the toxicity classifier. The insults in the test data are invented words."""

import random

import numpy as np
import pytest

from logweir.llm.toxicity import THRESHOLD, fit_toxicity, kneser_ney_probabilities
from logweir.session import create_small_dataframe
from tests.builders import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    words,
)

INSULTS = ["blorg", "Snarfle,", "gribbler", "zorkish!"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def text(seed: int, insults: list[str] = INSULTS) -> str:
    """Generate random text, adding about one insult per 30 words when ``seed`` is a multiple of 5."""
    rng = random.Random(seed)
    tokens = words(seed, rng.randrange(60, 200), vocabulary=800)
    for _ in range(len(tokens) // 30 if seed % 5 == 0 else 0):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(insults))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    # Add null, unknown, conflicting and duplicate labels to the ground truth, plus one with no matching document.
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (10, 1),
        (901, 0),
        (905, 0),
        (5_000, 1),
    ]
    labels = create_small_dataframe(
        spark,
        [(n, int(n % 5 == 0)) for n in range(400)] + edge_case_labels,
        LABEL_SCHEMA,
    )
    return fit_toxicity(
        documents(spark, [*EDGE_CASE_ROWS, *((n, text(n)) for n in range(400))]), labels
    )


def test_classifies_unseen_documents(spark, model):
    scores = rows(
        model.score(documents(spark, [(n, text(n)) for n in range(1_000, 1_300)])),
        "doc_id",
        "score",
    )
    assert [doc_id for doc_id, score in scores if score >= THRESHOLD] == list(
        range(1_000, 1_300, 5)
    )


def test_unseen_word_form_backs_off_to_stem(spark, model):
    assert (
        rows(
            model.drop_toxic(
                documents(spark, [(1, text(1_000, ["SNARFLING", "gribbled"]))])
            )
        )
        == []
    )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS).selectExpr("*", "'own' AS score")
    assert all(0 < score < 0.1 for (score,) in rows(model.score(docs), "score"))
    assert rows(model.drop_toxic(docs), "doc_id", "text", "score") == sort_rows(
        (*row, "own") for row in EDGE_CASE_ROWS
    )
    assert_extra_columns_preserved(model.drop_toxic(docs))
    assert rows(model.score(docs.limit(0))) == []


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 1 / 2), ([(n, 0) for n in range(20)], 1 / 10)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, expected):
    docs = documents(spark, [(n, text(n)) for n in range(20)])
    scores = rows(
        fit_toxicity(
            docs,
            create_small_dataframe(spark, labels, LABEL_SCHEMA),
            max_training_rows=8,
        ).score(docs),
        "score",
    )
    assert scores == [(pytest.approx(expected),)] * 20


def test_kneser_ney_matches_manual_calculation():
    counts = np.array([[[4, 0], [1, 1], [0, 0]], [[0, 0], [0, 2], [0, 0]]], float)
    actual = kneser_ney_probabilities(counts)
    shared_backoff = np.array([1.25 / 3, 0.25 / 3]) + 0.5 * 0.5
    non_toxic_backoff = np.array([1.25 / 3, 0.25 / 3]) + 0.5 * shared_backoff
    assert actual[0, 0] == pytest.approx([3.25 / 4, 0] + 0.75 / 4 * non_toxic_backoff)
    assert actual[0, 2] == pytest.approx(non_toxic_backoff)
    assert actual[1, 0] == pytest.approx([0, 0.25] + 0.75 * shared_backoff)
    assert actual.sum(axis=-1) == pytest.approx(np.ones((2, 3)))

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from logweir.llm import language_model
from logweir.llm.language_model import fit_mixture, score_documents
from tests.builders import rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def generate_markov_text(seed: int, length: int) -> str:
    """Generate text from a noisy first-order Markov chain."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(length):
        word_ids.append(
            (3 * word_ids[-1] + rng.randrange(2)) % 40
            if rng.random() < 0.9
            else rng.randrange(40)
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


@pytest.fixture
def learned(monkeypatch) -> list[np.ndarray]:
    """Capture the interpolation weights used for scoring."""
    captured_weights = []
    learn_weights = language_model._learn_weights
    monkeypatch.setattr(
        language_model,
        "_learn_weights",
        lambda *args: captured_weights.append(learn_weights(*args))
        or captured_weights[-1],
    )
    return captured_weights


def test_scores_match_reference_model_with_same_weights(spark, learned):
    given_rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_markov_text(n, 120)) for n in range(200)),
    ]
    actual = rows(
        score_documents(
            documents(spark, given_rows), col("doc_id") % 4 == 2, block_bytes=25_000
        )
    )

    held_out_mask = [
        doc_id is not None and doc_id > 0 and doc_id % 4 == 2
        for doc_id, _ in given_rows
    ]
    train_trigrams = [
        trigram
        for (_, text), is_held_out in zip(given_rows, held_out_mask)
        if not is_held_out
        for trigram in extract_trigrams(text)
    ]
    ngram_counts = Counter(
        trigram[skip:] for trigram in train_trigrams for skip in range(3)
    )
    context_counts = Counter(
        trigram[skip:2] for trigram in train_trigrams for skip in range(3)
    )
    n_tokens = len(train_trigrams)
    vocab_size = len({trigram[2] for trigram in train_trigrams})

    def compute_probability(trigram: tuple) -> float:
        context_offsets = [
            skip for skip in (2, 1, 0) if context_counts[trigram[skip:2]]
        ]
        estimates = [
            1 / (vocab_size + 1),
            *(
                ngram_counts[trigram[skip:]] / context_counts[trigram[skip:2]]
                for skip in context_offsets
            ),
        ]
        weights = learned[0][
            64 * len(context_offsets)
            + context_counts[trigram[context_offsets[-1] : 2]].bit_length()
        ][: len(estimates)]
        assert math.isclose(weights.sum(), 1)
        return weights @ estimates

    expected = []
    for (doc_id, text), is_held_out in zip(given_rows, held_out_mask):
        unigram_counts = [
            ngram_counts[trigram[2:]] for trigram in extract_trigrams(text)
        ]
        baseline_score = sum(
            math.log10((count + 0.5) / (n_tokens + 0.5 * (vocab_size + 1)))
            for count in unigram_counts
        )
        score = sum(
            math.log10(compute_probability(trigram))
            for trigram in extract_trigrams(text)
        )
        expected.append(
            (
                doc_id,
                is_held_out,
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                n_tokens,
                baseline_score,
                score,
            )
        )
    assert actual == [
        (*row[:5], *(pytest.approx(score, rel=1e-9) for score in row[5:]))
        for row in sort_rows(expected)
    ]
    assert all(
        score > 0.6 * baseline_score
        for doc_id, is_held_out, *_, baseline_score, score in actual
        if is_held_out and doc_id < 200
    )


def test_deleted_interpolation_avoids_overfitting_random_ngrams(spark, learned):
    score_documents(
        documents(
            spark, [(n, generate_text(n, 200, vocabulary=300)) for n in range(100)]
        ),
        order=2,
    )
    # Words are sampled independently, and their counts fall in or just below the 64-127 bucket.
    assert learned[0][2 * 64 + 7][2] < 0.05


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array([[0.7, 0.1], [0.2, 0.1], [0.1, 0.8]])
    assert fit_mixture(components, 1e6 * components @ [0.25, 0.75]) == pytest.approx(
        [0.25, 0.75], abs=1e-4
    )


@pytest.mark.parametrize(
    ("given_rows", "expected"),
    [([], []), ([(1, "a b")], [(1, True, 3, 0, 0, 0.0, 0.0)])],
)
def test_handles_empty_training_set(spark, given_rows, expected):
    assert (
        rows(score_documents(documents(spark, given_rows), lit(True), order=2))
        == expected
    )

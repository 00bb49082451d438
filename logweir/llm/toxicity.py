"""Toxicity scoring with two Kneser-Ney bigram models, one trained on toxic and one on non-toxic text.

Most terms are too rare, or too evenly distributed, for per-class counts: the differences would be noise that masks
the few discriminative words. A word therefore backs off to its stem, and a stem to counts shared by both classes.
Each model only learns the probability that the next word is out of vocabulary (OOV); the probability of the specific
OOV word is the same in both and cancels out. Words and stems are selected for the vocabulary by continuation count,
the number of distinct preceding words, which is not inflated by duplicates or spam.

The per-word log-likelihood ratio is calibrated to a probability by Platt scaling, fitted on out-of-fold ratios.
All counting runs in Spark; the model collected to the driver has at most ``(max_words + 2) ** 2`` counts per class
and fold.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    inline,
    lit,
    log,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from logweir.llm import arrays
from logweir.llm.columns import (
    SLICE_BYTES,
    unique_column_name,
    sanitized_text,
    with_batch_columns,
)
from logweir.llm.scratch import ScratchDir

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000
MAX_WORDS = 1000
_STEM_CHARS = 5
_DISCOUNT = 0.75
_N_FOLDS = 5
# A word gets per-class counts if it is ten times as frequent in toxic text and a G-test is significant at 0.1%.
_MIN_RATE_RATIO = 10
_MIN_EVIDENCE = 10.83
# Added to each text's word count so that a single word cannot dominate the score of a very short text.
_PRIOR_WORD_COUNT = 50
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)), "u1"
)


class _TokenizedBatch(NamedTuple):
    """Hashes of the lowercased words in a batch of texts, split on whitespace and ASCII punctuation.

    Word hashes are even and stem hashes are odd. Consecutive duplicate words are collapsed into one.
    """

    words: np.ndarray
    stems: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, offsets = arrays.to_byte_buffers(pc.utf8_lower(texts))
        words, lengths = arrays.split_words(
            arrays.to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(
                pa.string()
            )
        )
        stems = (
            arrays.hash_strings(pc.utf8_slice_codeunits(words, 0, _STEM_CHARS)).view(
                np.int64
            )
            | 1
        )
        hashes = arrays.hash_strings(words).view(np.int64) & ~1
        text_ids = arrays.lengths_to_segment_ids(lengths)
        run_starts, _ = arrays.find_runs(hashes, text_ids)
        return cls(
            hashes[run_starts],
            stems[run_starts],
            np.bincount(text_ids[run_starts], minlength=len(texts)),
        )

    def previous(self, values: np.ndarray, start_value: int) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[arrays.lengths_to_offsets(self.lengths)[:-1][self.lengths > 0]] = (
            start_value
        )
        return shifted

    def bigrams(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and current symbol for each word. The OOV and start symbols follow the vocabulary.

        If the vocabulary contains both a word and its stem, the lower index is used.
        """
        indices = np.array(
            [arrays.index_in(terms, vocabulary) for terms in (self.words, self.stems)]
        )
        symbols = np.where(indices >= 0, indices, len(vocabulary)).min(axis=0)
        return self.previous(symbols, len(vocabulary) + 1), symbols


@dataclass(frozen=True)
class _LogRatioModel:
    """Both language models, stored as the log ratio of toxic to non-toxic probability for each bigram."""

    vocabulary: np.ndarray
    log_ratios: np.ndarray

    def per_word(self, texts: pa.Array) -> np.ndarray:
        tokens = _TokenizedBatch.of(texts)
        ratios = self.log_ratios[tokens.bigrams(self.vocabulary)]
        return np.bincount(
            arrays.lengths_to_segment_ids(tokens.lengths), ratios, len(texts)
        ) / (tokens.lengths + _PRIOR_WORD_COUNT)


@dataclass(frozen=True)
class ToxicityModel:
    """Scores documents on their full text alone. Null text is treated as empty and gets the baseline score.

    Scoring returns one row per input row, including duplicates, and preserves all columns it does not overwrite.
    """

    contrast: _LogRatioModel
    intercept: float
    slope: float

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the probability that each document is toxic. Does not shuffle."""
        ratio_model = self.contrast
        ratios_df = with_batch_columns(
            docs,
            sanitized_text(),
            f"{output_col} double",
            lambda: lambda texts: [ratio_model.per_word(texts)],
        )
        return ratios_df.withColumn(
            output_col, 1 / (1 + exp(-self.intercept - self.slope * col(output_col)))
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the documents that score strictly below the threshold."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_words: int = MAX_WORDS,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_training_rows`` ids are used, sampled by hash. Labels with a null id or any other value are
    ignored. Examples are deduplicated by text, and a text is toxic if any of its labels is 1. If either class has
    no examples, all texts get the same score.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = broadcast(
        labels_by_id.orderBy(xxhash64("doc_id")).limit(max_training_rows)
    )
    labeled_docs = docs.select("doc_id", sanitized_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    deduplicated = labeled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    with ScratchDir(docs.sparkSession, "toxicity") as scratch:
        examples = scratch.table(
            deduplicated.withColumn("fold", pmod(xxhash64("text"), lit(_N_FOLDS)))
        )
        # Model f holds out fold f. The last model has no matching fold, so it is trained on all examples.
        vocabularies = _build_vocabularies(
            scratch.table(_continuation_counts(examples)), max_words
        )
        ratio_models = [
            _LogRatioModel(
                vocabulary,
                np.diff(np.log(kneser_ney_probabilities(counts)), axis=0)[0].astype(
                    np.float32
                ),
            )
            for vocabulary, counts in zip(
                vocabularies, _bigram_counts(examples, vocabularies), strict=True
            )
        ]
        return ToxicityModel(ratio_models[-1], *_calibrate(examples, ratio_models[:-1]))


def kneser_ney_probabilities(counts: np.ndarray) -> np.ndarray:
    """Compute interpolated Kneser-Ney probabilities from counts indexed by class, context and symbol.

    Bigrams back off to per-class continuation counts, which back off to continuation counts pooled over both classes.
    """

    def interpolate(counts: np.ndarray, backoff: np.ndarray) -> np.ndarray:
        discounted = np.maximum(counts - _DISCOUNT, 0) / np.maximum(
            counts.sum(axis=-1, keepdims=True), 1
        )
        return discounted + (1 - discounted.sum(axis=-1, keepdims=True)) * backoff

    pooled = interpolate(
        np.count_nonzero(counts.sum(axis=0), axis=0), np.array(1 / counts.shape[-1])
    )
    return interpolate(
        counts, interpolate(np.count_nonzero(counts, axis=1, keepdims=True), pooled)
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[part]
            for part in arrays.slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            )
        )


def _continuation_counts(examples: DataFrame) -> DataFrame:
    """Count the distinct words that precede each word or stem, per ``model`` and class."""

    def emit_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            tokens = _TokenizedBatch.of(batch["text"])
            fold_bits = 1 << (
                _N_FOLDS * batch["toxic"].to_numpy() + batch["fold"].to_numpy()
            ).repeat(tokens.lengths)
            for terms in (tokens.words, tokens.stems):
                yield pa.record_batch(
                    {
                        "unit": terms,
                        "before": tokens.previous(tokens.words, 0),
                        "origins": fold_bits,
                    }
                )

    def count_contexts(toxic: int, model: int) -> Column:
        train_mask = sum(
            1 << (_N_FOLDS * toxic + fold) for fold in range(_N_FOLDS) if fold != model
        )
        return count_if(col("origins").bitwiseAND(train_mask) != 0).alias(
            "toxic" if toxic else "ordinary"
        )

    by_model = [
        struct(
            lit(model).alias("model"),
            count_contexts(0, model),
            count_contexts(1, model),
        )
        for model in range(_N_FOLDS + 1)
    ]
    return (
        examples.mapInArrow(emit_bigrams, "unit bigint, before bigint, origins bigint")
        .groupBy("unit", "before")
        .agg(bit_or("origins").alias("origins"))
        .groupBy("unit")
        .agg(array(*by_model).alias("by_model"))
        .select("unit", inline("by_model"))
    )


def _build_vocabularies(continuations: DataFrame, max_words: int) -> list[np.ndarray]:
    """Select, for each model, the words and stems most significantly associated with toxic text."""
    vocabularies = [np.zeros(0, np.int64)] * (_N_FOLDS + 1)
    for model, n_nontoxic, n_toxic in (
        continuations.groupBy("model").sum("ordinary", "toxic").collect()
    ):
        if n_nontoxic and n_toxic:
            nontoxic_rate, toxic_rate = (
                col("ordinary") / n_nontoxic,
                col("toxic") / n_toxic,
            )
            pooled_rate = (col("ordinary") + col("toxic")) / (n_nontoxic + n_toxic)
            g_statistic = 2 * sum(
                coalesce(col(name) * log(try_divide(rate, pooled_rate)), lit(0))
                for name, rate in (("ordinary", nontoxic_rate), ("toxic", toxic_rate))
            )
            meets_ratio = toxic_rate >= _MIN_RATE_RATIO * nontoxic_rate
            candidates = continuations.filter(
                (col("model") == model) & meets_ratio & (g_statistic >= _MIN_EVIDENCE)
            )
            top_terms = candidates.orderBy(g_statistic.desc(), "unit").limit(max_words)
            # A stem no more frequent in non-toxic text than its words takes precedence, and also covers unseen forms.
            ranked = sorted(
                top_terms.collect(), key=lambda row: (row.ordinary, -(row.unit & 1))
            )
            vocabularies[model] = np.array([row.unit for row in ranked], np.int64)
    return vocabularies


def _bigram_counts(
    examples: DataFrame, vocabularies: list[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield each model's bigram counts, indexed by class, context and symbol."""
    shapes = [
        (2, len(vocabulary) + 2, len(vocabulary) + 1) for vocabulary in vocabularies
    ]

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            tokens = _TokenizedBatch.of(batch["text"])
            toxic, fold = (
                batch[name].to_numpy().repeat(tokens.lengths)
                for name in ("toxic", "fold")
            )
            for model, vocabulary in enumerate(vocabularies):
                cells = np.ravel_multi_index(
                    (toxic, *tokens.bigrams(vocabulary)), shapes[model]
                )
                cells, counts = np.unique(cells[fold != model], return_counts=True)
                yield pa.record_batch(
                    {"model": np.full(len(cells), model), "cell": cells, "n": counts}
                )

    totals = (
        examples.mapInArrow(count_bigrams, "model bigint, cell bigint, n bigint")
        .groupBy("model", "cell")
        .sum("n")
    )
    models, cells, counts = (column.to_numpy() for column in totals.toArrow().columns)
    for model, shape in enumerate(shapes):
        yield np.bincount(
            cells[models == model], counts[models == model], np.prod(shape)
        ).reshape(shape)


def _calibrate(
    examples: DataFrame, ratio_models: list[_LogRatioModel]
) -> tuple[float, float]:
    """Return the logistic intercept and slope, fitted on a histogram of out-of-fold log ratios."""

    def cross_validate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            for fold, model in enumerate(ratio_models):
                held_out = batch.filter(pc.equal(batch["fold"], fold))
                yield pa.record_batch(
                    {
                        "ratio": model.per_word(held_out["text"]).round(3),
                        "toxic": held_out["toxic"],
                    }
                )

    histogram = (
        examples.mapInArrow(cross_validate, "ratio double, toxic int")
        .groupBy("ratio", "toxic")
        .count()
    )
    sorted_histogram = histogram.toArrow().sort_by(
        [("ratio", "ascending"), ("toxic", "ascending")]
    )
    return _fit_logistic(*(column.to_numpy() for column in sorted_histogram.columns))


def _fit_logistic(
    ratios: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling with damped Newton steps. Label smoothing keeps the slope finite for separable classes."""
    n_toxic = counts @ labels
    n_nontoxic = counts @ (1 - labels)
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_nontoxic + 2))
    # Clip at the mean toxic ratio: larger values add no information, and a few outliers would flatten the curve.
    limit = abs((counts * labels) @ ratios) / max(n_toxic, 1)
    features = np.column_stack((np.ones(len(ratios)), ratios.clip(-limit, limit)))

    def loss(coefs: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    intercept_only = coefs = np.array([np.log((n_toxic + 1) / (n_nontoxic + 1)), 0])
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * (targets - probs)))
        coefs = min((coefs + step / 2**halvings for halvings in range(20)), key=loss)
    # Fall back to the intercept-only model so that a higher log ratio never lowers the score.
    return tuple(map(float, coefs if coefs[1] > 0 else intercept_only))

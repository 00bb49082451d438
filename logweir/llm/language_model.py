"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of each order.
The weights are bucketed by the longest context seen in training and the magnitude of its count. They are fitted by
expectation-maximisation on leave-one-out counts, which exclude each training document in turn.

Every training n-gram is counted, keyed by a 64-bit hash. The counts stay distributed: each block of documents
receives only the counts for its own n-grams. Only totals and weights are collected to the driver.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from logweir.llm import arrays
from logweir.llm.blocks import BLOCK_BYTES, Blocks, bucket_sorted_hashes
from logweir.llm.columns import sanitized_text
from logweir.llm.scratch import ScratchDir, materialize

ORDER = 3
MAX_ORDER = 7
_START, _END = np.uint64(1), np.uint64(2)
_MAGNITUDES = 64
# When fitting weights, estimates are quantized to half a bit to bound the number of distinct token cases.
_LEVELS = 128
_LEVELS_PER_BIT = 2
_MAX_EM_STEPS = 200
_SMALL_COUNT = 255


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Each input row yields:

    - ``doc_id``, ``held_out``, ``n_tokens``, and ``n_known``, the number of its tokens seen in training;
    - ``train_tokens``, the number of tokens in the training corpus;
    - ``score``, the log10 probability of the text; all out-of-vocabulary words share one vocabulary entry;
    - ``base_score``, the log10 probability under a baseline unigram model with add-0.5 smoothing.

    Null text is treated as empty and has only the end token. Rows with a null ``held_out`` are used for training.
    Duplicate rows count separately, and ids may be null or non-unique. Without training rows every score is 0.
    Other columns are ignored, texts are never truncated, and empty input produces empty output.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order lies from 1 to {MAX_ORDER}, not at {order}")
    texts = docs.select(
        col("doc_id").cast("bigint"),
        sanitized_text().alias("text"),
        lit(held_out).cast("boolean").eqNullSafe(True).alias("held_out"),
    )
    with ScratchDir(docs.sparkSession, "language-model") as scratch:
        blocks = Blocks.deal(texts, scratch, block_bytes)
        by_order = [
            scratch.table(_corpus_counts(blocks, n)) for n in range(1, order + 1)
        ]
        totals = _CorpusTotals(
            *(
                total or 0
                for total in by_order[0]
                .agg(F.sum("n_tokens"), F.sum("n_types"))
                .first()
            )
        )
        counts = reduce(DataFrame.union, by_order).select(
            "block", "n", "bucket", "small", "large"
        )
        weights = _learn_weights(blocks, counts, totals, order)
        schema = (
            "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
            "base_score double, score double"
        )
        scores = blocks.beside(counts).applyInArrow(
            lambda rows, block_counts: _score_block(
                rows, block_counts, totals, weights
            ),
            schema,
        )
        return materialize(scores, "language-model-scores")


def fit_mixture(estimates: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Fit a mixture weight per column by EM to maximise held-out likelihood, with a pseudocount of one for each."""
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(_MAX_EM_STEPS):
        expected_counts = weights * ((n_tokens / (estimates @ weights)) @ estimates) + 1
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < 1e-6:
            break
    return weights


class _CorpusTotals(NamedTuple):
    n_tokens: int
    n_types: int


class _BlockTokens:
    """The tokens of all documents in a block, stored as flat arrays."""

    def __init__(self, rows: pa.Table):
        words, n_words = arrays.hash_lowercased_words(rows["text"])
        self.lengths = n_words + 1
        self.starts = arrays.lengths_to_offsets(self.lengths)[:-1]
        self.hashes = np.insert(words, np.cumsum(n_words), _END)
        self.trains = ~rows["held_out"].to_numpy().repeat(self.lengths)

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        return (
            self.hashes
            if n == 1
            else arrays.mix64(self.previous(self.ngrams(n - 1), _START)) + self.hashes
        )

    def previous(self, values: np.ndarray, fill_value: np.generic) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def counts(self, n: int, answers: pa.Table, delete_own: bool = False) -> np.ndarray:
        """Look up the training count of each token's n-gram, optionally excluding the token's own document."""
        ngrams = self.ngrams(n)
        sort_indices = arrays.stable_argsort(ngrams)
        ngrams = ngrams[sort_indices]
        totals, _ = _unpack_counts(
            answers.filter(pc.equal(answers["n"], n)).sort_by("bucket")
        )
        sorted_counts = totals.repeat(arrays.find_runs(ngrams)[1])
        if delete_own:
            in_doc_counts = arrays.find_runs(
                ngrams, arrays.lengths_to_segment_ids(self.lengths)[sort_indices]
            )[1]
            sorted_counts -= (
                in_doc_counts.repeat(in_doc_counts) * self.trains[sort_indices]
            )
        counts = np.empty_like(sorted_counts)
        counts[sort_indices] = sorted_counts
        return counts

    def estimates(
        self, counts: list[np.ndarray], n_tokens: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's weight bucket and its maximum-likelihood estimate per order (0 for unseen contexts)."""
        # The context is the (n-1)-gram ending at the previous token. For a first token, use the end token's count.
        n_documents = counts[0][self.starts + self.lengths - 1]
        buckets = np.zeros(len(self.hashes), np.int64)
        estimates = []
        for n, count in enumerate(counts, 1):
            context_count = (
                n_tokens if n == 1 else self.previous(counts[n - 2], n_documents)
            )
            np.copyto(
                buckets,
                n * _MAGNITUDES + np.frexp(context_count)[1],
                where=context_count > 0,
            )
            estimates.append(count / np.maximum(context_count, 1))
        return buckets, estimates

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)


def _corpus_counts(blocks: Blocks, n: int) -> DataFrame:
    """Return corpus-wide training counts for each block's distinct n-grams, grouped by bucket and sorted by hash."""
    n_buckets = blocks.count

    def count_block_ngrams(key: tuple, rows: pa.Table) -> pa.Table:
        tokens = _BlockTokens(rows)
        ngrams = tokens.ngrams(n)
        sort_indices = arrays.stable_argsort(ngrams)
        run_starts, _ = arrays.find_runs(ngrams[sort_indices])
        distinct = ngrams[sort_indices[run_starts]]
        counts = np.add.reduceat(
            tokens.trains[sort_indices], run_starts, dtype=np.int64
        )
        buckets, lengths = bucket_sorted_hashes(distinct, n_buckets)
        key_columns = {"bucket": buckets, "block": pa.repeat(key[0], len(buckets))}
        return pa.table(
            {
                **key_columns,
                "ngrams": arrays.pack(distinct, lengths),
                **_pack_counts(counts, lengths),
            }
        )

    def merge_counts(partials: pa.Table) -> pa.Table:
        ngrams, _ = arrays.unpack(partials["ngrams"], np.uint64)
        counts, lengths = _unpack_counts(partials)
        n_tokens = np.add.reduceat(counts, arrays.lengths_to_offsets(lengths)[:-1])
        sort_indices = arrays.stable_argsort(ngrams)
        run_starts, run_lengths = arrays.find_runs(ngrams[sort_indices])
        totals = np.add.reduceat(counts[sort_indices], run_starts)
        counts[sort_indices] = totals.repeat(run_lengths)
        n_types = np.bincount(
            arrays.lengths_to_segment_ids(lengths)[
                sort_indices[run_starts[totals > 0]]
            ],
            minlength=len(partials),
        )
        key_columns = {"bucket": partials["bucket"], "block": partials["block"]}
        return pa.table(
            {
                **key_columns,
                "n_tokens": n_tokens,
                "n_types": n_types,
                **_pack_counts(counts, lengths),
            }
        )

    key_schema = "bucket bigint, block bigint"
    counts_schema = "small binary, large binary"
    partial_counts = blocks.rows.groupBy("block").applyInArrow(
        count_block_ngrams, f"{key_schema}, ngrams binary, {counts_schema}"
    )
    totals = blocks.by_bucket(partial_counts).applyInArrow(
        merge_counts, f"{key_schema}, n_tokens bigint, n_types bigint, {counts_schema}"
    )
    return totals.withColumn("n", lit(n))


def _pack_counts(counts: np.ndarray, lengths: np.ndarray) -> dict[str, pa.Array]:
    """Pack counts into one byte each, with an overflow column for the few large values."""
    large_indices = np.flatnonzero(counts >= _SMALL_COUNT)
    return {
        "small": arrays.pack(
            np.minimum(counts, _SMALL_COUNT).astype(np.uint8), lengths
        ),
        "large": arrays.pack(
            counts[large_indices],
            np.diff(large_indices.searchsorted(arrays.lengths_to_offsets(lengths))),
        ),
    }


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    small, lengths = arrays.unpack(rows["small"], np.uint8)
    counts = small.astype(np.int64)
    counts[small == _SMALL_COUNT] = arrays.unpack(rows["large"], np.int64)[0]
    return counts, lengths


def _learn_weights(
    blocks: Blocks, counts: DataFrame, totals: _CorpusTotals, order: int
) -> np.ndarray:
    """Fit each bucket's interpolation weights for the uniform distribution and every n-gram order."""
    n_buckets = (order + 1) * _MAGNITUDES
    shape = (n_buckets, *[_LEVELS] * order)

    def count_cases(rows: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = _BlockTokens(rows)
        leave_one_out = [
            tokens.counts(n, answers, delete_own=True) for n in range(1, order + 1)
        ]
        cases, estimates = tokens.estimates(
            leave_one_out, (totals.n_tokens - tokens.lengths).repeat(tokens.lengths)
        )
        with np.errstate(divide="ignore"):
            for estimate in estimates:
                level = np.rint(
                    np.clip(-_LEVELS_PER_BIT * np.log2(estimate), 0, _LEVELS - 1)
                )
                cases = cases * _LEVELS + level.astype(np.int64)
        cases, n_tokens = np.unique(cases[tokens.trains], return_counts=True)
        return pa.table({"case": cases, "n_tokens": n_tokens})

    def fit_bucket(key: tuple, cases: pa.Table) -> pa.Table:
        cases = cases.sort_by("case")
        bucket = key[0].as_py()
        levels = np.column_stack(np.unravel_index(cases["case"].to_numpy(), shape))[
            :, : bucket // _MAGNITUDES + 1
        ]
        estimates = np.where(
            levels < _LEVELS - 1, np.exp2(-levels / _LEVELS_PER_BIT), 0
        )
        estimates[:, 0] = 1 / (totals.n_types + 1)
        return pa.table(
            {
                "bucket": [bucket],
                "weights": [fit_mixture(estimates, cases["n_tokens"].to_numpy())],
            }
        )

    weights_df = (
        blocks.beside(counts)
        .applyInArrow(count_cases, "case bigint, n_tokens bigint")
        .groupBy("case")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("bucket", expr(f"`case` div {_LEVELS**order}"))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket bigint, weights array<double>")
    )
    # Buckets without held-out tokens default to equal weights across all orders with a seen context.
    is_usable = np.arange(order + 1) <= np.arange(n_buckets)[:, None] // _MAGNITUDES
    weights = is_usable / is_usable.sum(axis=1, keepdims=True)
    for bucket, bucket_weights in weights_df.collect():
        weights[bucket, : len(bucket_weights)] = bucket_weights
    return weights


def _score_block(
    rows: pa.Table, answers: pa.Table, totals: _CorpusTotals, weights: np.ndarray
) -> pa.Table:
    tokens = _BlockTokens(rows)
    counts = [tokens.counts(n, answers) for n in range(1, weights.shape[1])]
    buckets, estimates = tokens.estimates(counts, np.int64(totals.n_tokens))
    uniform_prob = 1 / (totals.n_types + 1)
    mixture_probs = sum(
        weight[buckets] * estimate
        for weight, estimate in zip(weights.T, [uniform_prob, *estimates])
    )
    baseline_probs = (counts[0] + 0.5) / (totals.n_tokens + 0.5 * (totals.n_types + 1))
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "held_out": rows["held_out"],
            "n_tokens": tokens.lengths,
            "n_known": tokens.sums(np.sign(counts[0])),
            "train_tokens": np.full(len(rows), totals.n_tokens),
            "base_score": tokens.sums(np.log10(baseline_probs)),
            "score": tokens.sums(np.log10(mixture_probs)),
        }
    )

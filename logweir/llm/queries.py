"""Predefined queries that run each operator over a whole corpus.

Each query takes a Spark session and a directory containing the Parquet tables ``documents``, ``labels`` and ``pages``.
Where it can be expressed in SQL, a query has a DuckDB reference statement that defines its result or leading columns.
Vocabulary files are read from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
)

from logweir.llm import bpe, toxicity
from logweir.llm.columns import sanitized_text
from logweir.llm.exact_duplicates import mark_exact_duplicates
from logweir.llm.html_text import extract_main_text
from logweir.llm.language_model import score_documents
from logweir.llm.mixing import mix_sources, tempered_weights
from logweir.llm.near_duplicates import mark_near_duplicates
from logweir.llm.quality import apply_quality_filters
from logweir.llm.repeated_spans import remove_repeated_spans
from logweir.llm.token_counts import count_tokens

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 2048
MIXING_EXPONENT = 0.5
LANGUAGE_MODEL_FOLDS = 5
TOXICITY_FOLDS = 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the fold excluded from training. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(1)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out a third for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~is_held_out(TOXICITY_FOLDS)
    )
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counted = count_tokens(
        read_table(spark, data_dir, "documents"),
        vocabulary_file(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counted.select(
        "doc_id",
        octet_length(sanitized_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes."""
    encoded = bpe.round_trip(
        read_table(spark, data_dir, "documents"),
        vocabulary_file(ENCODING_RANKS, tokenizer_dir),
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and return removal statistics per document."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return mark_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 80% of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), is_held_out(LANGUAGE_MODEL_FOLDS)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    scored = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus, preserving its expected size.

    Each source is weighted by the square root of its document count.
    """
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, tempered_weights(docs, MIXING_EXPONENT))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


_FOLDED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, text_sha256
FROM (SELECT doc_id, sha256({_FOLDED_TEXT}) AS text_sha256 FROM documents)
WINDOW same AS (PARTITION BY text_sha256)
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, removed line counts, and whether it passes the quality filters."""
    return apply_quality_filters(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_share",
    )


TEXT_STATISTICS_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, {_WORD}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
), words AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_id, place, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS 4 PRECEDING) AS five FROM words
), repeated AS (
    SELECT row_id, place FROM windows WHERE place >= 5 QUALIFY count(*) OVER (PARTITION BY row_id, five) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place - step) AS n FROM repeated, range(5) AS steps(step) GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_id)
"""

"""Exact deduplication by two-pass Bloom filtering.

The first pass builds a filter of potentially duplicated hashes. In the second, only rows that match the filter are
shuffled and compared by SHA-256; all others skip the shuffle. Everything runs in the JVM.

Texts are duplicates if they are identical after ASCII lowercasing, with null treated as empty. The duplicate with
the largest ``doc_id`` is kept; null ids rank lowest. Empty input produces empty output.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc_nulls_last, lit, sha2

from logweir.llm.bloom import MAX_WORDS, BloomFilter
from logweir.llm.columns import ascii_lower, unique_column_name
from logweir.llm.groups import salted_join
from logweir.llm.scratch import materialize


def mark_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Other columns are ignored. Every occurrence of a repeated row counts towards ``group_size`` and gets the same
    output values.
    """
    digest = col("text_sha256")
    digests = materialize(
        docs.select("doc_id", _digest().alias("text_sha256")), "text-digests"
    )
    bloom_filter = _build_duplicate_filter(digests, digest, max_filter_words)
    candidates = bloom_filter.hits(digests, digest)
    groups = candidates.groupBy(digest).agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    joined = salted_join(
        candidates, materialize(groups, "equal-texts"), "text_sha256", col("doc_id")
    )
    unique = bloom_filter.misses(digests, digest).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return joined.unionByName(unique).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), digest
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Deduplicate documents by text, preserving all columns. Ties on ``doc_id`` are broken arbitrarily."""
    bloom_filter = _build_duplicate_filter(docs, _digest(), max_filter_words)
    digest_col = unique_column_name(docs, "digest")
    rank_col = unique_column_name(docs, "place")
    # Spark keeps only each task's top row per group before the shuffle, so large groups don't cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(digest_col).orderBy(desc_nulls_last("doc_id"))
    )
    candidates = bloom_filter.hits(
        docs.withColumn(digest_col, _digest()), col(digest_col)
    )
    deduplicated = (
        candidates.withColumn(rank_col, row_number)
        .filter(col(rank_col) == 1)
        .drop(digest_col, rank_col)
    )
    return bloom_filter.misses(docs, _digest()).union(deduplicated)


def _digest() -> Column:
    return sha2(ascii_lower(coalesce("text", lit(""))), 256)


def _build_duplicate_filter(
    df: DataFrame, digest: Column, max_words: int
) -> BloomFilter:
    bloom_filter = BloomFilter.of_repeats(df, digest, df.count(), max_words)
    return replace(
        bloom_filter, words=materialize(bloom_filter.words, "repeated-texts")
    )

"""Quality filters: clean each text line by line, then flag documents by the fraction of text removed.

Every function returns one row per input row, including duplicates, and preserves all columns it does not overwrite.
Null text is treated as empty, and texts are never truncated.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    split,
    struct,
    transform,
    when,
)

from logweir.llm.arrays import (
    hash_strings,
    hash_windows,
    index_in,
    lengths_to_segment_ids,
    split_words,
)
from logweir.llm.columns import unique_column_name, sanitized_text, with_batch_columns

# Patterns for boilerplate notices that sites repeat on every page.
BOILERPLATE_PHRASES = (
    "accept (all )?cookies",
    "all rights reserved",
    "click here",
    "cookie (policy|settings)",
    r"copyright (©|\(c\))? ?\d{4}",
    "enable javascript",
    "follow us on",
    "javascript (is disabled|is required|must be enabled)",
    "(log|sign) in to (comment|continue|your account)",
    "lorem ipsum",
    "privacy policy",
    "share (on (facebook|twitter)|this (article|page|post))",
    "skip to (main )?content",
    "subscribe to our",
    "terms (and conditions|of service|of use)",
    "uses? cookies",
)
_SENTENCE_END = r"""[.!?…]["'’”»)\]]*(\s|$)|[。！？؟।]"""
_NOISE = "[!#$%&*<>?^{}~]"
_MENU_SEPARATOR = "[|>»›•·]"
_SYMBOL = "[#*$%&|<>]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class LineRules:
    """Rules that determine which lines are removed.

    - Navigation: two or more separators split the line into items averaging under ``menu_item_chars`` characters.
    - Boilerplate: the line has at most ``notice_chars`` characters and matches a ``boilerplate`` pattern
      (case-insensitive).
    - Punctuation: the line has no sentence-ending punctuation, or its noise characters, such as ``#`` and ``!``,
      number more than three and exceed ``max_noise_share`` of its length.
    """

    menu_item_chars: int = 25
    notice_chars: int = 200
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    max_noise_share: float = 0.1

    def failure(self, line: Column) -> Column:
        """Return the name of the first rule the line fails, or null if it is blank or passes every rule."""
        n_separators = regexp_count(line, lit(_MENU_SEPARATOR))
        n_noise_chars = regexp_count(line, lit(_NOISE))
        n_chars = length(line)
        has_boilerplate = (
            line.rlike(rf"(?i)\b({'|'.join(self.boilerplate)})\b")
            if self.boilerplate
            else lit(False)
        )
        return (
            when(~line.rlike(_WORD_CHARACTER), None)
            .when(
                n_separators > greatest(lit(1), n_chars / self.menu_item_chars - 1),
                "navigation",
            )
            .when((n_chars <= self.notice_chars) & has_boilerplate, "boilerplate")
            .when(~line.rlike(_SENTENCE_END), "punctuation")
            .when(
                n_noise_chars > greatest(lit(3), n_chars * self.max_noise_share),
                "punctuation",
            )
        )


def clean_lines(
    docs: DataFrame, rules: LineRules = LineRules(), max_lost_share: float = 0.5
) -> DataFrame:
    """Remove lines that fail a rule, and flag documents that lose too much text as a result.

    Adds ``clean_text``; the removed line counts ``n_navigation_lines``, ``n_boilerplate_lines`` and
    ``n_punctuation_lines``; ``lost_share``, the fraction of characters removed; and ``kept``. A document is kept if
    its cleaned text has at least one word and its ``lost_share`` is at most ``max_lost_share``.
    """
    lines_col = unique_column_name(docs, "judged_lines")
    text = sanitized_text()
    classified_lines = transform(
        split(text, "\n"),
        lambda line: struct(line.alias("line"), rules.failure(line).alias("rule")),
    )

    def filter_lines(rule: str | None) -> Column:
        return F.filter(lines_col, lambda entry: entry["rule"].eqNullSafe(rule))

    removed_counts = {
        f"n_{rule}_lines": size(filter_lines(rule)).cast("bigint")
        for rule in ("navigation", "boilerplate", "punctuation")
    }
    lost_share = (length(text) - length("clean_text")) / greatest(length(text), lit(1))
    return (
        docs.withColumn(lines_col, classified_lines)
        .withColumns(
            {
                "clean_text": array_join(filter_lines(None)["line"], "\n"),
                **removed_counts,
            }
        )
        .withColumn("lost_share", lost_share)
        .withColumn(
            "kept",
            (col("lost_share") <= max_lost_share)
            & col("clean_text").rlike(_WORD_CHARACTER),
        )
        .drop(lines_col)
    )


def text_statistics(docs: DataFrame, window_words: int = 5) -> DataFrame:
    """Add statistics computed on the raw text. Words are split on ASCII whitespace and are case-sensitive.

    - ``n_words`` and ``word_chars``: the word count and the total word length in code points.
    - ``n_repeat_words``: words covered by an n-gram of ``window_words`` words that occurs more than once in the text.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    """

    def compute_word_stats(texts: pa.Array) -> list[np.ndarray]:
        words, n_words = split_words(texts)
        doc_indices = lengths_to_segment_ids(n_words)
        word_chars = np.bincount(
            doc_indices, pc.utf8_length(words).to_numpy(), len(texts)
        ).astype(np.int64)
        is_repeated = _in_repeated_window(
            hash_strings(words), doc_indices, window_words
        )
        return [
            n_words,
            word_chars,
            np.bincount(doc_indices[is_repeated], minlength=len(texts)),
        ]

    lines_col = unique_column_name(docs, "worded_lines")
    schema = "n_words bigint, word_chars bigint, n_repeat_words bigint"
    return (
        with_batch_columns(docs, sanitized_text(), schema, lambda: compute_word_stats)
        .withColumn(
            "n_symbols", regexp_count(sanitized_text(), lit(_SYMBOL)).cast("bigint")
        )
        .withColumn(
            lines_col,
            F.filter(
                split(sanitized_text(), "\n"), lambda line: line.rlike(_WORD_CHARACTER)
            ),
        )
        .withColumn(
            "n_dup_lines",
            (size(lines_col) - size(array_distinct(lines_col))).cast("bigint"),
        )
        .drop(lines_col)
    )


def apply_quality_filters(
    docs: DataFrame,
    rules: LineRules = LineRules(),
    max_lost_share: float = 0.5,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Apply ``text_statistics`` and ``clean_lines``. Flag short or repetitive texts as ``base_failed`` and not kept."""
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        clean_lines(text_statistics(docs), rules, max_lost_share)
        .withColumn("base_failed", (col("n_words") < min_words) | too_repetitive)
        .withColumn("kept", col("kept") & ~col("base_failed"))
    )


def _in_repeated_window(
    word_hashes: np.ndarray, doc_indices: np.ndarray, window_words: int
) -> np.ndarray:
    window_hashes = hash_windows(word_hashes, window_words)
    starts = np.flatnonzero(
        doc_indices[: len(window_hashes)] == doc_indices[window_words - 1 :]
    )
    keys = window_hashes[starts] + doc_indices[starts].astype(np.uint64)
    sorted_keys = np.sort(keys)
    repeated_starts = starts[
        index_in(keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]) >= 0
    ]
    is_covered = np.zeros(len(word_hashes), bool)
    for offset in range(window_words):
        is_covered[repeated_starts + offset] = True
    return is_covered

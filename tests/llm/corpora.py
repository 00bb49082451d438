"""Small test corpora. All text here and in the tests that use it is synthetic."""

import os
import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from logweir.session import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bits block bucket computed copy count digest group_size hashed identity judged_lines n_parts node part place "
    "rate rated_source root row_key size slot toxic weight worded_lines"
).split()


def get_tokenizer_path(filename: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)


def words(seed: int, n_words: int, vocabulary: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(words(seed, n_words, vocabulary)) + "."


# Covers null, empty, whitespace-only and very long text, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\v\f"),
    (904, generate_text(904, 30_000)),
    (905, generate_text(905, 40)),
    (905, generate_text(905, 40)),
    (905, generate_text(906, 40)),
    (None, generate_text(905, 40)),
    (None, generate_text(907, 40)),
    (-908, "É é\x00😀 x İ ß"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding columns with conflicting or dotted names set to ``extra``."""
    base_df = create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).coalesce(2)
    return base_df.select(
        "*",
        *(lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]),
    )


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    extra_values = (
        result_df.select(*CONFLICTING_COLUMNS, "`dotted.name`").distinct().collect()
    )
    assert [set(row) for row in extra_values] == [{"extra"}]


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``builders.rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])

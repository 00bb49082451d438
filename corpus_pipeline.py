"""Preprocess raw documents into a shuffled, tokenized corpus for language model training.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages except the last
preserve the input columns. Handling of edge-case rows is left to the underlying operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from logweir.llm import bpe, queries
from logweir.llm.exact_duplicates import drop_exact_duplicates
from logweir.llm.mixing import mix_sources, tempered_weights
from logweir.llm.near_duplicates import drop_near_duplicates
from logweir.llm.scratch import ScratchDir, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by the model trained on the corpus labels."""
    return queries.toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size after filtering."""
    return mix_sources(docs, tempered_weights(docs, queries.MIXING_EXPONENT))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with BPE and return ``doc_id``, ``source``, ``n_tokens`` and ``token_ids``."""
    encoded = bpe.encode(docs, queries.vocabulary_file(queries.ENCODING_RANKS))
    return encoded.select(
        "doc_id",
        "source",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage writes Parquet; only the final output is retained."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with ScratchDir(spark, "corpus-pipeline") as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)

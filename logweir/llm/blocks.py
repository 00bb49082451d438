"""Block partitioning of documents, for operators that run a lookup for every position in a corpus.

A block is the amount of text a task processes at once. Its distinct hashes are shuffled to buckets, packed into one
row per bucket, and the lookup results come back the same way. However frequent a word or passage is, its bucket
receives it only once per block, and the texts are shuffled only once.
"""

import json
from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from logweir.llm.arrays import find_runs
from logweir.llm.scratch import ScratchDir

BLOCK_BYTES = 6 << 20
_ROW_BYTES = 64
_MAX_TASKS = 1 << 16


@dataclass(frozen=True)
class Blocks:
    """A materialised table of documents keyed by ``block``. ``count`` is the number of both blocks and buckets."""

    rows: DataFrame
    count: int
    task_names: list[int]

    @classmethod
    def deal(
        cls, docs: DataFrame, scratch: ScratchDir, block_bytes: int = BLOCK_BYTES
    ) -> Self:
        """Hash-partition documents by id and text, so that no single source or duplicate group skews a block."""
        total_bytes = docs.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
        count = max(
            ceil(total_bytes / block_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        keys = (
            _find_partition_keys(docs.sparkSession, count)
            if count <= _MAX_TASKS
            else []
        )
        keyed = docs.withColumn(
            "block",
            _to_partition_key(pmod(xxhash64("doc_id", "text"), lit(count)), keys),
        )
        return cls(
            scratch.bucketed(keyed, "block", min(count, _MAX_TASKS)), count, keys
        )

    def by_bucket(self, lookups: DataFrame) -> GroupedData:
        """Group rows by ``bucket``, an index less than ``count``."""
        keyed = lookups.withColumn(
            "bucket_name", _to_partition_key(col("bucket"), self.task_names)
        )
        return keyed.repartition(min(self.count, _MAX_TASKS), "bucket_name").groupBy(
            "bucket_name"
        )

    def beside(self, results: DataFrame) -> PandasCogroupedOps:
        """Cogroup the documents with ``results`` on ``block``."""
        return self.rows.groupBy("block").cogroup(results.groupBy("block"))


def _find_partition_keys(spark: SparkSession, n_partitions: int) -> list[int]:
    """Find keys that Spark hashes to distinct partitions.

    Sequential keys would leave a third of the partitions empty and overload others.
    """
    candidates = spark.range(0, 40 * n_partitions, 1, 1).groupBy(
        pmod(F.hash("id"), lit(n_partitions))
    )
    return sorted(key for _, key in candidates.min("id").collect())


def _to_partition_key(index: Column, keys: list[int]) -> Column:
    return (
        get(from_json(lit(json.dumps(keys)), "array<bigint>"), index.cast("int"))
        if keys
        else index
    )


def bucket_sorted_hashes(
    sorted_hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition ascending hashes, returning the non-empty buckets in ascending order and their sizes."""
    buckets = ((sorted_hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)
    starts, lengths = find_runs(buckets)
    return buckets[starts], lengths

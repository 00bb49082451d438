"""Skew-tolerant joins between rows and their per-group aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SALT = 256
MAX_SALTS = 4096
MAX_SALTED_GROUPS = 100_000


def salted_join(
    df: DataFrame, groups: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Inner-join ``df`` with ``groups``, a materialised table with one row per key and a ``group_size`` column.

    The largest groups are salted in proportion to their size: their rows get a salt from the hash of ``salt_by``,
    and their row in ``groups`` is replicated for each salt. The list of hot keys is broadcast, so its size is capped;
    a group beyond the cap is joined unsalted, and holds less than 1 / ``MAX_SALTED_GROUPS`` of the rows.
    """
    salts_needed = least(ceil(col("group_size") / ROWS_PER_SALT), lit(MAX_SALTS))
    large_groups = groups.filter(col("group_size") > ROWS_PER_SALT).orderBy(
        desc("group_size"), key
    )
    hot_keys = broadcast(
        large_groups.limit(MAX_SALTED_GROUPS).select(key, salts_needed.alias("n_parts"))
    )
    n_salts = coalesce("n_parts", lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "part", pmod(xxhash64(salt_by), n_salts)
    )
    replicated = groups.join(hot_keys, key, "left").withColumn(
        "part", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("n_parts")
        .join(replicated.drop("n_parts"), [key, "part"])
        .drop("part")
    )


def allow_skew_join(aggregated: DataFrame) -> DataFrame:
    """Add a rebalance hint so adaptive query execution (AQE) can split skewed keys on the other side of a join.

    AQE skips this optimisation if the join would reuse the partitioning of an aggregation.
    """
    return aggregated.hint("rebalance")

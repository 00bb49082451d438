"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

HOT_SHARE = 0.01
SALTS = 64
MAX_BROADCAST_ROWS = 1_000_000


def find_hot_keys(df: DataFrame, key: str, min_share: float = HOT_SHARE) -> list:
    """Return the keys that account for more than ``min_share`` of the rows (at most ``1 / min_share`` keys).

    The first scan finds candidates in bounded memory. The second counts them exactly to drop false positives,
    since salting a key that is not hot needlessly replicates the other side's rows.
    """
    candidates = df.filter(col(key).isNotNull()).freqItems([key], min_share).first()[0]
    counts = dict(
        df.groupBy(when(col(key).isin(candidates), col(key))).count().collect()
    )
    threshold = max(min_share * sum(counts.values()), 1)
    return sorted(
        candidate
        for candidate, count in counts.items()
        if candidate is not None and count > threshold
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_hot_keys: Sequence = (),
    right_hot_keys: Sequence = (),
    how: str = "inner",
    num_salts: int = SALTS,
) -> DataFrame:
    """Run a batch or streaming inner or left equi-join, salting hot keys to spread them across tasks.

    Rows with a hot key on one side are hashed by content into ``num_salts`` buckets, and matching rows on
    the other side are replicated to every bucket. The result is the same as an unsalted join.
    """
    if how not in ("inner", "left") or (how == "left" and right_hot_keys):
        raise ValueError(
            "only inner joins, and left joins without hot keys on the right, can be salted"
        )
    join_keys = [key]
    if left_hot_keys or how == "left":
        # A left join keeps rows with null keys, which would otherwise all be shuffled to one partition.
        is_hot = col(key).isin(*left_hot_keys) | col(key).isNull()
        left, right = _salt_and_replicate(left, right, is_hot, num_salts, "_left_part")
        join_keys.append("_left_part")
    if right_hot_keys:
        right, left = _salt_and_replicate(
            right, left, col(key).isin(*right_hot_keys), num_salts, "_right_part"
        )
        join_keys.append("_right_part")
    return left.join(right, join_keys, how).drop(*join_keys[1:])


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    lookup_row_count: int,
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a narrow lookup table of known size, broadcasting it if small and salting every key otherwise."""
    if lookup_row_count <= max_broadcast:
        return df.join(broadcast(lookup_df), key, "left")
    salted_df, replicated_df = _salt_and_replicate(
        df, lookup_df, lit(True), SALTS, "_part"
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_part"], "left").drop(
        "_part"
    )


def with_group_sum(
    df: DataFrame, key: str, value: str, output_column: str, num_salts: int = SALTS
) -> DataFrame:
    """Add the sum of ``value`` per non-null key. To avoid skew, the window runs only over salted partial sums."""
    salted_df = df.withColumn("_part", pmod(xxhash64(*df.columns), lit(num_salts)))
    partial_sums = salted_df.groupBy(key, "_part").agg(
        F.sum(value).alias(output_column)
    )
    totals = partial_sums.withColumn(
        output_column, F.sum(output_column).over(Window.partitionBy(key))
    )
    return salted_df.join(totals, [key, "_part"]).select(*df.columns, output_column)


def _salt_and_replicate(
    skewed_df: DataFrame,
    other_df: DataFrame,
    is_hot: Column,
    num_salts: int,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    num_buckets = when(is_hot, num_salts).otherwise(1)
    return (
        skewed_df.withColumn(
            salt_column, pmod(xxhash64(*skewed_df.columns), num_buckets).cast("int")
        ),
        other_df.withColumn(salt_column, explode(sequence(lit(0), num_buckets - 1))),
    )

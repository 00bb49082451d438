"""Bloom filters that are built and probed with SQL expressions alone."""

import operator
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from logweir.llm.columns import unique_column_name

MAX_WORDS = 1 << 21
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class BloomFilter:
    """A table of 64-bit words, without those that are zero. A key sets one bit in each quarter of one word.

    Probing broadcasts the table, which never has more than ``max_words`` rows, a power of two. More keys
    than that size suits only raise the share of false hits; no key is ever missed.
    """

    words: DataFrame
    n_words: int

    @classmethod
    def of(cls, rows: DataFrame, key: Column, max_words: int = MAX_WORDS) -> Self:
        """A filter of the keys of all rows."""
        return cls._folded(_key_masks(rows, key, max_words), max_words)

    @classmethod
    def of_repeats(
        cls, rows: DataFrame, key: Column, n_rows: int, max_words: int = MAX_WORDS
    ) -> Self:
        """A filter of the keys that several rows have: the bits that are set more than once.

        Tasks merge their rows into words before the shuffle. There are as many of these as rows, and they stay
        distributed; only the few with repeats are folded into the filter.
        """
        n_words = 1 << n_rows.bit_length()
        tallies = (
            _key_masks(rows, key, n_words)
            .groupBy("slot")
            .agg(
                bit_or("bits").alias("seen"),
                bit_xor("bits").alias("odd"),
                count("*").alias("n_keys"),
            )
        )
        even = col("seen").bitwiseXOR(col("odd"))
        # If ones and twos account for every mark, the even bits are the repeated ones. Otherwise any may be.
        at_most_twice = bit_count("odd") + 2 * bit_count(even) == _BITS_PER_KEY * col(
            "n_keys"
        )
        repeated = tallies.select(
            "slot", when(at_most_twice, even).otherwise(col("seen")).alias("bits")
        )
        return cls._folded(
            repeated.filter(bit_count("bits") >= _BITS_PER_KEY), min(n_words, max_words)
        )

    @classmethod
    def _folded(cls, words: DataFrame, n_words: int) -> Self:
        if n_words.bit_count() != 1:
            raise ValueError(f"a filter's size is a power of two, not {n_words}")
        slot = col("slot").bitwiseAND(n_words - 1).alias("slot")
        return cls(words.groupBy(slot).agg(bit_or("bits").alias("bits")), n_words)

    def hits(self, rows: DataFrame, key: Column) -> DataFrame:
        """The rows whose key may be in the filter, without a shuffle."""
        return self._probe(rows, key, "left_semi")

    def misses(self, rows: DataFrame, key: Column) -> DataFrame:
        """All other rows."""
        return self._probe(rows, key, "left_anti")

    def _probe(self, rows: DataFrame, key: Column, how: str) -> DataFrame:
        hashed, slot, bits = (
            unique_column_name(rows, name) for name in ("hashed", "slot", "bits")
        )
        wanted = _bit_mask(col(hashed))
        found = (col(slot) == _slot(col(hashed), self.n_words)) & (
            col(bits).bitwiseAND(wanted) == wanted
        )
        words = broadcast(self.words.toDF(slot, bits))
        return (
            rows.withColumn(hashed, xxhash64(key)).join(words, found, how).drop(hashed)
        )


def _key_masks(rows: DataFrame, key: Column, n_words: int) -> DataFrame:
    hashes = rows.select(xxhash64(key).alias("hashed"))
    return hashes.select(
        _slot(col("hashed"), n_words).alias("slot"),
        _bit_mask(col("hashed")).alias("bits"),
    )


def _slot(hashed: Column, n_words: int) -> Column:
    return shiftrightunsigned(hashed, 4 * _BITS_PER_KEY).bitwiseAND(n_words - 1)


def _bit_mask(hashed: Column) -> Column:
    places = (
        shiftright(hashed, 4 * quarter).bitwiseAND(15) + 16 * quarter
        for quarter in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("bigint")
    return reduce(
        operator.add,
        (call_function("shiftleft", one, place.cast("int")) for place in places),
    )

"""Deterministic hash-based sampling and bucketing, independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring

_HASH_RANGE = 2**32


def _random_bits(key: Column, salt: str, seed: int) -> Column:
    # A separate salt per use keeps a row's label, split and fold independent under the same seed.
    digest = md5(concat_ws(":", lit(f"{salt}:{seed}"), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def random_bucket(key: Column, num_buckets: int, salt: str, seed: int) -> Column:
    """Hash each key to a uniformly distributed integer from 0 to ``num_buckets - 1``."""
    return (_random_bits(key, salt, seed) % num_buckets).cast("int")


def is_sampled(key: Column, fraction: float, salt: str, seed: int) -> Column:
    """Return true for approximately the given fraction of keys."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies from 0 to 1, not at {fraction}")
    return _random_bits(key, salt, seed) < int(fraction * _HASH_RANGE)

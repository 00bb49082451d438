"""Mix sources to target weights by Poisson resampling. Everything runs in the JVM."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    broadcast,
    ceil,
    col,
    exp,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from logweir.llm.columns import unique_column_name
from logweir.llm.scratch import materialize
from logweir.session import create_small_dataframe

MAX_BROADCAST_SOURCES = 100_000
SALTS = 256
# Poisson counts are additive, so higher rates are sampled in parts to keep exp(-rate) from underflowing.
_MAX_PART_RATE = 16


def tempered_weights(
    docs: DataFrame, exponent: float, size: Column | None = None
) -> DataFrame:
    """Compute each ``source``'s ``weight`` as size ** ``exponent``: 1 keeps the current mix, 0 makes it uniform."""
    return _source_sizes(docs, size).select(
        "source", F.pow("size", exponent).alias("weight")
    )


def repetition_rates(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    scale: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return each ``source`` included in the mix with its ``rate``, the expected number of copies per document."""
    if not 0 <= scale < float("inf"):
        raise ValueError(f"the scale must be finite and not negative, but is {scale}")
    if isinstance(weights, Mapping):
        weights = create_small_dataframe(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
    sizes_and_weights = _source_sizes(docs, size).unionByName(
        weights.select("source", "weight"), True
    )
    sources = materialize(
        sizes_and_weights.groupBy("source").agg(
            F.sum("size").alias("size"), F.sum("weight").alias("weight")
        ),
        "source-sizes",
    )
    is_included = (col("size") > 0) & (col("weight") > 0)
    total_size, total_weight = sources.agg(
        F.sum("size"), F.sum(when(is_included, col("weight")))
    ).first()
    if not (total_weight or 0) < float("inf"):
        raise ValueError("weights must be finite")
    size_per_weight = scale * total_size / total_weight if total_weight else 0.0
    return sources.filter(is_included).select(
        "source", (size_per_weight * col("weight") / col("size")).alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    scale: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    max_broadcast: int = MAX_BROADCAST_SOURCES,
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and return all copies in random order.

    In expectation the result is ``scale`` times as large as the input, and each ``source`` contributes in proportion
    to its weight. Both are measured by ``size``, such as a token count column, or by document count if omitted. The
    result has the input's columns. Counts and order are derived from hashes of the seed, ``doc_id`` and ``text``, so
    they are deterministic regardless of partitioning or task retries.

    A null source is treated as a regular source, and a null size as 0. Sources without a positive weight and size
    are dropped, and the remaining weights are renormalised. Rows with null ids or texts are sampled as usual, and
    duplicate rows each get the same count. Empty input produces empty output.
    """
    hash_col, source_col, rate_col, part_col, copy_col = (
        unique_column_name(docs, name)
        for name in ("identity", "rated_source", "rate", "part", "copy")
    )
    rates = repetition_rates(docs, weights, scale, size).toDF(source_col, rate_col)
    hashed_docs = docs.withColumn(hash_col, xxhash64(lit(seed), "doc_id", "text"))
    join_condition = col("source").eqNullSafe(col(source_col))
    if rates.count() <= max_broadcast:
        joined = hashed_docs.join(broadcast(rates), join_condition)
    else:
        salted_rates = rates.withColumn(
            part_col, explode(sequence(lit(0), lit(SALTS - 1)))
        ).hint("merge")
        joined = hashed_docs.join(
            salted_rates, join_condition & (pmod(hash_col, lit(SALTS)) == col(part_col))
        ).drop(part_col)

    n_parts = floor(col(rate_col) / _MAX_PART_RATE) + 1
    uniform = shiftrightunsigned(xxhash64(hash_col, part_col), 11) / float(2**53)
    n_copies = poisson_quantile(uniform, col(rate_col) / n_parts)
    copies = joined.withColumn(part_col, explode(sequence(lit(1), n_parts))).withColumn(
        copy_col, explode(array_remove(sequence(lit(0), n_copies), 0))
    )
    with_sort_key = copies.withColumn(
        copy_col, xxhash64(hash_col, part_col, copy_col)
    ).drop(hash_col, source_col, rate_col, part_col)
    return with_sort_key.orderBy(copy_col).drop(copy_col)


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``uniform``. Valid for means below 700."""

    def make_state(count: Column, mass: Column, remaining: Column) -> Column:
        return struct(
            count.alias("count"), mass.alias("mass"), (remaining - mass).alias("left")
        )

    def update_state(acc: Column, count: Column) -> Column:
        return when(acc["left"] < 0, acc).otherwise(
            make_state(count, acc["mass"] * mean / count, acc["left"])
        )

    # The tail probability beyond this count is below the resolution of the uniform samples.
    max_count = ceil(mean + 9 * sqrt(mean) + 12).cast("int")
    return aggregate(
        sequence(lit(1), max_count),
        make_state(lit(0), exp(-mean), uniform),
        update_state,
    )["count"]


def _source_sizes(docs: DataFrame, size: Column | None) -> DataFrame:
    doc_size = lit(1.0) if size is None else size.cast("double")
    return docs.groupBy("source").agg(F.sum(doc_size).alias("size"))

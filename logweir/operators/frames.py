"""DataFrame utilities shared across operators."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
)

from logweir.functions.text import without
from logweir.session import scoped_defaults

# Aggregate name -> (aggregate function, null-safe function that merges two partial results).
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda left, right: coalesce(left + right, left, right)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def evaluate_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Catalyst inlines a projected expression into every filter that it pushes below the projection, which
    would repeat a full parse per predicate. Filters on a generator's output are not pushed down.
    """
    return rows.withColumn(name, expr).withColumn(name, explode(array(name)))


def normalize_fields(
    rows: DataFrame,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    cast: Mapping[str, str] | None = None,
    unquote: Sequence[str] = (),
) -> DataFrame:
    """Drop, rename, cast and strip double quotes from columns, in that order. Failed casts produce null."""
    casts = {
        name: col(name).try_cast(data_type) for name, data_type in (cast or {}).items()
    }
    unquoted = {name: without(col(name), '"') for name in unquote}
    return (
        rows.drop(*drop)
        .withColumnsRenamed(dict(rename or {}))
        .withColumns(casts | unquoted)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def number_duplicates(
    rows: DataFrame, name: str = "copy", run_length: int = 100_000
) -> DataFrame:
    """Number the occurrences of each distinct row from 0, giving a key that is independent of input order.

    Duplicates are counted before the shuffle and re-expanded after it. Large counts are split into runs of
    ``run_length`` and distributed across tasks.
    """
    counts = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    run_starts = sequence(lit(0), col("_copies") - 1, lit(run_length))
    runs = counts.withColumn(name, explode(run_starts))
    is_skewed = col("_copies") > run_length
    indices = sequence(name, least(col(name) + run_length, "_copies") - 1)
    skewed_runs = runs.filter(is_skewed).repartition(
        rows.sparkSession.sparkContext.defaultParallelism, name
    )
    return (
        runs.filter(~is_skewed)
        .union(skewed_runs)
        .withColumn(name, explode(indices))
        .drop("_copies")
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with their 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(col("place") <= k)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    block_size: int,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running aggregates, given as ``name=("sum", column)``, over the group's rows with a lower ``order_by``.

    Supports ``sum``, ``min`` and ``max``. The result is null if there are no such rows, and ``<name>_overall``
    covers the whole group. A plain window would sort the entire group in one task, so each range of
    ``block_size`` ordering values is scanned separately and only the block totals are combined.
    """
    preceding = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*keys)
    prior_blocks = group_window.orderBy("_block").rangeBetween(*preceding)
    prior_rows = (
        Window.partitionBy(*keys, "_block").orderBy(order_by).rangeBetween(*preceding)
    )
    block_totals = []
    cross_block = {}
    within_block = {}
    combined = {}
    for name, (agg_name, column) in aggregates.items():
        agg_fn, combine_fn = _RUNNING_AGGREGATES[agg_name]
        block_totals.append(agg_fn(column).alias(name))
        cross_block |= {
            f"_{name}": agg_fn(name).over(prior_blocks),
            f"{name}_overall": agg_fn(name).over(group_window),
        }
        within_block[name] = agg_fn(column).over(prior_rows)
        combined[name] = combine_fn(col(name), col(f"_{name}"))

    with_block = rows.withColumn("_block", order_by - pmod(order_by, lit(block_size)))
    per_block = (
        with_block.groupBy(*keys, "_block")
        .agg(*block_totals)
        .withColumns(cross_block)
        .drop(*aggregates)
    )
    joined = (
        with_block.withColumns(within_block)
        .join(per_block, [*keys, "_block"])
        .withColumns(combined)
    )
    return joined.select(
        *rows.columns, *aggregates, *(f"{name}_overall" for name in aggregates)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Lineage is kept, so lost partitions can be recomputed."""
    # By default a cached result keeps every shuffle partition, however few rows it has.
    with scoped_defaults(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

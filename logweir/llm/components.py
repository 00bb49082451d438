"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014).

The edge count never grows, and the number of iterations is logarithmic in component size. Minima are partially
aggregated before the shuffle, and adaptive query execution splits joins that are skewed by high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from logweir.llm.groups import allow_skew_join
from logweir.llm.scratch import ScratchDir


def connected_components(edge_list: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = scratch.table(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = scratch.table(_small_star_step(scratch.table(_large_star_step(edges))))
    return edges


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy(col("node").alias("middle")).agg(
        F.min("root").alias("lowest")
    )
    joined = edges.join(
        allow_skew_join(min_neighbours), col("root") == col("middle"), "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    minima = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    src = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        edges.join(allow_skew_join(minima), "node")
        .select(src.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), F.max("is_larger").alias("is_larger")
    )
    return degrees.filter((col("degree") > 1) & (col("is_larger") == 1)).count() == 0

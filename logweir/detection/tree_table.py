"""Table-backed decision trees for models too large to serialize with every task."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from logweir.detection.features import TREE_FEATURES
from logweir.detection.tree import (
    MAX_NODES,
    NODE_SCHEMA,
    Node,
    Tree,
    collect_nodes_if_small,
)
from logweir.sources.versions import load_table, save_table
from logweir.storage import Folder, create_workspace


@dataclass(frozen=True)
class TreeTable:
    """A decision tree with its upper levels in memory (``top``) and its leaves in a table.

    Each row of ``leaves`` has a ``gate_id`` (the leaf of ``top`` it falls under), its ``leaf_id``, its label counts
    and its bounds per feature: ``above_<feature>`` and ``up_to_<feature>``. A bound is null if no split on the
    decision path sets it.
    """

    nodes: DataFrame
    top: Tree
    leaves: DataFrame

    @staticmethod
    def load(folder: Folder) -> "AnyTree":
        return load_tree(folder)

    def save(self, folder: Folder) -> None:
        save_table(self.nodes, folder)


AnyTree = Tree | TreeTable


def load_tree(folder: Folder) -> AnyTree:
    """Load a saved tree of any size for scoring."""
    return open_tree(load_table(folder, NODE_SCHEMA))


def open_tree(nodes: DataFrame, max_nodes: int = MAX_NODES) -> AnyTree:
    """Build a ``Tree`` if the table fits ``max_nodes``, else a ``TreeTable`` with at most that many nodes in memory."""
    if (rows := collect_nodes_if_small(nodes, max_nodes)) is not None:
        return Tree(rows)
    workspace = create_workspace(nodes.sparkSession, "tree-table")
    nodes = save_table(nodes, workspace / "nodes")
    bounded_nodes = save_table(_with_local_bounds(nodes), workspace / "steps")
    root = bounded_nodes.join(
        nodes.select(col("node_id").alias("parent_id")), "parent_id", "left_anti"
    )
    level, top_nodes, fits_in_memory, depth = (
        root.withColumn("gate_id", col("node_id")),
        [],
        True,
        0,
    )
    while level_size := (
        level := save_table(level, workspace / "levels" / str(depth))
    ).count():
        if (
            fits_in_memory := fits_in_memory
            and len(top_nodes) + level_size <= max_nodes
        ):
            top_nodes += [
                (*node[:5], 1, 0) for node in level.select(*Node._fields).collect()
            ]
            level = level.withColumn("gate_id", col("node_id"))
        save_table(level.filter("is_leaf"), workspace / "leaves" / str(depth))
        level, depth = _expand_children(level, bounded_nodes), depth + 1
    bound_cols = (
        f"{bound}_{name}" for name in TREE_FEATURES for bound in ("above", "up_to")
    )
    top_tree = Tree(top_nodes)
    leaves = nodes.sparkSession.read.parquet(
        (workspace / "leaves").path, recursiveFileLookup=True
    )
    return TreeTable(
        nodes,
        top_tree,
        leaves.selectExpr(
            "gate_id", "node_id AS leaf_id", "count0", "count1", *bound_cols
        ),
    )


def _with_local_bounds(nodes: DataFrame) -> DataFrame:
    """Add ``is_leaf`` and the feature bounds implied by failing earlier siblings' tests and passing the node's own."""
    preceding_siblings = (
        Window.partitionBy("parent_id")
        .orderBy("child_order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bounds = {}
    for name in TREE_FEATURES:
        threshold = when(col("feature") == name, col("threshold"))
        bounds |= {
            f"above_{name}": F.max(threshold).over(preceding_siblings),
            f"up_to_{name}": threshold,
        }
    parents = nodes.selectExpr("parent_id AS node_id", "false AS is_leaf").distinct()
    return (
        nodes.withColumns(bounds)
        .join(parents, "node_id", "left")
        .fillna({"is_leaf": True})
    )


def _expand_children(level: DataFrame, bounded_nodes: DataFrame) -> DataFrame:
    """Return the next level, where each child inherits its parent's ``gate_id`` and is narrowed by its bounds."""
    bound_exprs = (
        f"{sql_func}(parent.{bound}_{name}, child.{bound}_{name}) AS {bound}_{name}"
        for name in TREE_FEATURES
        for bound, sql_func in (("above", "greatest"), ("up_to", "least"))
    )
    joined = bounded_nodes.alias("child").join(
        level.alias("parent"), expr("child.parent_id = parent.node_id")
    )
    return joined.selectExpr(
        *(f"child.{name}" for name in (*Node._fields, "is_leaf")),
        "parent.gate_id",
        *bound_exprs,
    )

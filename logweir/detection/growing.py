"""Train a classification tree using Gini impurity and exact splits.

Training rows are first aggregated into label counts per *cell*, a distinct combination of feature values,
which reduces web traffic data by orders of magnitude. The top nodes are then split level by level using
distributed histograms, until there are enough subtrees to run in parallel and each fits in a single task.
The subtrees are then trained in parallel (following Panda et al., "PLANET", 2009).
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from logweir.detection.features import TREE_FEATURES, has_features, tree_feature_column
from logweir.detection.labels import NoTrainingRows, label_counts
from logweir.detection.scoring import leaf_index, lookup_leaf_value
from logweir.detection.tree import ALWAYS, NODE_SCHEMA, Node, Tree
from logweir.detection.tree_table import AnyTree, open_tree
from logweir.operators.frames import cached, evaluate_once
from logweir.session import create_small_dataframe
from logweir.sources.versions import save_table
from logweir.storage import temporary_workspace

# Deeper trees mostly overfit the noise in weak labels.
MAX_DEPTH = 8

# Maximum cells per task (about 25 MB), and the minimum worth distributing across idle task slots.
MAX_CELLS_PER_TASK = 500_000
MIN_TASK_CELLS = 2_500


class _NodeStats(NamedTuple):
    cells: int
    count0: int
    count1: int


def aggregate_feature_cells(
    samples: DataFrame,
    features: Sequence[str] = TREE_FEATURES,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the label counts ``count0`` and ``count1`` per key and cell, dropping rows with missing features."""
    return (
        samples.where(has_features(features))
        .groupBy(*keys, *(tree_feature_column(name).alias(name) for name in features))
        .agg(*label_counts())
    )


def train_tree(
    samples: DataFrame,
    features: Sequence[str] = TREE_FEATURES,
    max_depth: int | None = MAX_DEPTH,
) -> AnyTree:
    """Fit a tree to labelled requests."""
    return fit_cells(aggregate_feature_cells(samples, features), features, max_depth)


def fit_cells(
    cells: DataFrame,
    features: Sequence[str] = TREE_FEATURES,
    max_depth: int | None = MAX_DEPTH,
) -> AnyTree:
    """Fit a tree to pre-aggregated cells. Duplicate cells are merged and extra columns are ignored."""
    merged_df = cells.groupBy(*features).agg(
        F.sum("count0").alias("count0"), F.sum("count1").alias("count1")
    )
    with cached(merged_df):
        return open_tree(grow_tree(merged_df, features, max_depth))


def grow_tree(
    cells: DataFrame,
    features: Sequence[str] = TREE_FEATURES,
    max_depth: int | None = None,
    task_cells: int = MAX_CELLS_PER_TASK,
) -> DataFrame:
    """Train a tree on distinct cells and return its node table.

    ``cells`` is scanned several times and should be cached. A node becomes a leaf if it is pure, has a single
    cell, or is at ``max_depth``. All other nodes are split at the midpoint between adjacent values that
    minimizes Gini impurity.
    """
    top_tree, node_stats = _grow_top_levels(cells, features, max_depth, task_cells)
    subtree_roots = _splittable_leaves(top_tree, node_stats, max_depth)
    leaf_counts = {
        leaf.node_id: node_stats[leaf.node_id][1:]
        for leaf in top_tree.leaves
        if leaf.node_id not in subtree_roots
    }
    top_rows = [
        (*node[:5], *leaf_counts.get(node.node_id, (0, 0))) for node in top_tree.nodes
    ]
    depth_limits = {
        node_id: None if max_depth is None else max_depth - top_tree.depth_of[node_id]
        for node_id in subtree_roots
    }
    subtrees_df = (
        _assign_cells_to_nodes(cells, top_tree, subtree_roots)
        # An explicit partition count stops AQE from coalescing the subtrees, which are small but compute-heavy.
        .repartition(2 * len(subtree_roots) + 1, "node_id")
        .groupBy("node_id")
        .applyInPandas(_make_subtree_udf(list(features), depth_limits), NODE_SCHEMA)
    )
    return subtrees_df.union(
        create_small_dataframe(cells.sparkSession, top_rows, NODE_SCHEMA).coalesce(1)
    )


def _grow_top_levels(
    cells: DataFrame, features: Sequence[str], max_depth: int | None, task_cells: int
) -> tuple[Tree, dict[int, _NodeStats]]:
    """Split the top levels using histograms, one Spark job per level. Return the tree and per-node statistics."""
    spark = cells.sparkSession
    node_stats = {
        1: _NodeStats(*cells.agg(count("*"), F.sum("count0"), F.sum("count1")).first())
    }
    if not node_stats[1].cells:
        raise NoTrainingRows
    # Until training finishes, unsplit nodes carry a placeholder count so that they pass leaf validation.
    nodes = [Node(1, 0, 0, ALWAYS, 0.0, 1, 0)]
    scanned_count = node_stats[1].cells
    fanout_depth = (spark.sparkContext.defaultParallelism - 1).bit_length()

    def is_large(node_id: int, depth: int) -> bool:
        return node_stats[node_id].cells > (
            min(task_cells, MIN_TASK_CELLS) if depth < fanout_depth else task_cells
        )

    with temporary_workspace(spark, "tree-levels") as temp_dir:
        while True:
            top_tree = Tree(nodes)
            large_ids = [
                node
                for node in _splittable_leaves(top_tree, node_stats, max_depth)
                if is_large(node, top_tree.depth_of[node])
            ]
            if not large_ids:
                return top_tree, node_stats
            active_cells, active_count = _assign_cells_to_nodes(
                cells, top_tree, large_ids
            ), sum(node_stats[node].cells for node in large_ids)
            # Materialize only the active cells whenever that at least halves the scan for subsequent levels.
            if task_cells < active_count <= scanned_count // 2:
                cells = active_cells = save_table(active_cells, temp_dir)
                scanned_count = active_count
            for node_id, (_, feature, threshold, *left_stats) in sorted(
                _find_best_splits(active_cells, features).items()
            ):
                right_stats = (
                    total - left
                    for total, left in zip(node_stats[node_id], left_stats, strict=True)
                )
                for child_order, predicate, stats in (
                    (0, (feature, threshold), left_stats),
                    (1, (ALWAYS, 0.0), right_stats),
                ):
                    nodes.append(
                        Node(len(nodes) + 1, node_id, child_order, *predicate, 1, 0)
                    )
                    node_stats[len(nodes)] = _NodeStats(*stats)


def _splittable_leaves(
    top_tree: Tree, node_stats: dict[int, _NodeStats], max_depth: int | None
) -> list[int]:
    leaf_stats = ((leaf.node_id, node_stats[leaf.node_id]) for leaf in top_tree.leaves)
    return [
        node_id
        for node_id, stats in leaf_stats
        if stats.cells > 1 and all(stats) and top_tree.depth_of[node_id] != max_depth
    ]


def _assign_cells_to_nodes(
    cells: DataFrame, top_tree: Tree, node_ids: list[int]
) -> DataFrame:
    target_ids = set(node_ids)
    leaf_ids = [
        leaf.node_id if leaf.node_id in target_ids else None for leaf in top_tree.leaves
    ]
    return evaluate_once(
        cells, "node_id", lookup_leaf_value(leaf_ids, "bigint", leaf_index(top_tree))
    ).where("node_id IS NOT NULL")


def _find_best_splits(cells: DataFrame, features: Sequence[str]) -> dict[int, tuple]:
    """Return each node's best split: its impurity, feature, threshold and the left child's ``_NodeStats`` fields.

    The histogram for each node and feature is scanned by a single task. It has one row per distinct value,
    up to 2^24 for an encoded feature.
    """
    histogram_df = (
        cells.unpivot(
            ["node_id", "count0", "count1"], list(features), "feature", "value"
        )
        .groupBy("node_id", "feature", "value")
        .agg(
            count("*").alias("cells"),
            F.sum("count0").alias("count0"),
            F.sum("count1").alias("count1"),
        )
    )
    full_window = Window.partitionBy("node_id", "feature")
    left_window = full_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, -1
    )
    split_columns = {
        "below": F.max("value").over(left_window),
        "left_cells": F.sum("cells").over(left_window),
    }
    for label in (0, 1):
        left_count = F.sum(f"count{label}").over(left_window)
        split_columns |= {
            f"left{label}": left_count,
            f"right{label}": F.sum(f"count{label}").over(full_window) - left_count,
        }
    split_sql = """struct(
        double(left0) * left1 / (left0 + left1) + double(right0) * right1 / (right0 + right1),
        feature, (below + value) / 2, left_cells, left0, left1)"""
    candidates_df = histogram_df.withColumns(split_columns).where("below IS NOT NULL")
    best_per_feature = (
        candidates_df.groupBy("node_id", "feature")
        .agg(F.min(expr(split_sql)))
        .collect()
    )
    return {
        node_id: split
        for node_id, _, split in sorted(
            best_per_feature, key=lambda row: row[2], reverse=True
        )
    }


def _make_subtree_udf(
    features: list[str], depth_limits: dict[int, int | None]
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the UDF that trains one node's subtree. It is self-contained, so executors do not need this package."""
    features = sorted(features)
    columns, always = list(Node._fields), ALWAYS

    def find_level_splits(
        values: np.ndarray, counts: np.ndarray, node_idx: np.ndarray, totals: np.ndarray
    ) -> tuple:
        """Return the best feature index (-1 for a single-cell node) and threshold for each node in a level."""
        min_impurity = np.full(len(totals), np.inf)
        best_feature = np.full(len(totals), -1)
        best_threshold = np.zeros(len(totals))
        count_offsets = np.cumsum(totals, axis=0) - totals
        for feature_idx in range(len(features)):
            sort_order = np.lexsort((values[:, feature_idx], node_idx))
            sorted_values = values[sort_order, feature_idx]
            sorted_nodes = node_idx[sort_order]
            candidates = np.flatnonzero(
                (sorted_nodes[:-1] == sorted_nodes[1:])
                & (sorted_values[:-1] < sorted_values[1:])
            )
            left = (
                np.cumsum(counts[sort_order], axis=0)[candidates]
                - count_offsets[sorted_nodes[candidates]]
            )
            right = totals[sorted_nodes[candidates]] - left
            impurity = left.prod(axis=1) / left.sum(axis=1) + right.prod(
                axis=1
            ) / right.sum(axis=1)
            ranked = np.lexsort((impurity, sorted_nodes[candidates]))
            best = ranked[
                np.unique(sorted_nodes[candidates][ranked], return_index=True)[1]
            ]
            best = best[impurity[best] < min_impurity[sorted_nodes[candidates[best]]]]
            improved_nodes = sorted_nodes[candidates[best]]
            min_impurity[improved_nodes], best_feature[improved_nodes] = (
                impurity[best],
                feature_idx,
            )
            best_threshold[improved_nodes] = (
                sorted_values[candidates[best]] + sorted_values[candidates[best] + 1]
            ) / 2
        return best_feature, best_threshold

    def grow_subtree(cells: pd.DataFrame) -> pd.DataFrame:
        root_id = int(cells["node_id"].iloc[0])
        values, counts = cells[features].to_numpy(), cells[
            ["count0", "count1"]
        ].to_numpy(np.float64)
        node_idx = np.zeros(len(cells), np.int64)
        level_nodes, nodes, depth = [[root_id]], [], 0
        while level_nodes:
            totals = np.column_stack(
                [np.bincount(node_idx, counts[:, label]) for label in (0, 1)]
            )
            best_feature, best_threshold = find_level_splits(
                values, counts, node_idx, totals
            )
            should_split = (
                (best_feature >= 0)
                & totals.all(axis=1)
                & (depth != depth_limits[root_id])
            )
            children = []
            for index, node in enumerate(level_nodes):
                node.extend((0, 0) if should_split[index] else map(int, totals[index]))
                if should_split[index]:
                    # Descendant ids start at the subtree's root id times 2^32 to avoid collisions across tasks.
                    child_id = (root_id << 32) + len(nodes) + len(children)
                    children.append(
                        [
                            child_id,
                            node[0],
                            0,
                            features[best_feature[index]],
                            best_threshold[index],
                        ]
                    )
                    children.append([child_id + 1, node[0], 1, always, 0.0])
            values, counts, node_idx = (
                array[should_split[node_idx]] for array in (values, counts, node_idx)
            )
            goes_right = (
                values[np.arange(len(node_idx)), best_feature[node_idx]]
                > best_threshold[node_idx]
            )
            node_idx = 2 * (np.cumsum(should_split) - 1)[node_idx] + goes_right
            nodes.extend(children)
            level_nodes, depth = children, depth + 1
        return pd.DataFrame(nodes, columns=columns)

    return grow_subtree

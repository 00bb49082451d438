"""Score batch and streaming requests with a tree. A join is needed only if the tree is too large for a task."""

import json
import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    from_json,
    get,
    lit,
    pandas_udf,
    struct,
    when,
)

from logweir.detection.features import TREE_FEATURES, has_features, tree_feature_column
from logweir.detection.tree import ALWAYS, Node, Tree
from logweir.detection.tree_table import AnyTree, TreeTable
from logweir.functions.times import WINDOW_MS, window_key_columns
from logweir.operators.frames import evaluate_once
from logweir.streaming.event_time import tumbling_aggregate

# Size limits for compiling a tree to one nested CASE. Larger trees would be slow to plan or overflow the stack.
MAX_CASE_NODES = 2_000
MAX_CASE_DEPTH = 24


def score_requests(
    access: DataFrame,
    tree: AnyTree,
    threshold: float = 0.5,
    complete_only: bool = False,
) -> DataFrame:
    """Add ``leaf_id``, ``probability`` and ``malicious`` (1 if the probability exceeds the threshold).

    All three are null if the request reaches a split on a missing feature or, with ``complete_only``,
    if any feature is missing. An existing ``malicious`` column is replaced.
    """
    if isinstance(tree, TreeTable):
        return _join_leaves(
            score_requests(access, tree.top, threshold, complete_only),
            tree.leaves,
            threshold,
        )
    probabilities = [leaf.count1 / (leaf.count0 + leaf.count1) for leaf in tree.leaves]
    feature_columns = {f"_{name}": tree_feature_column(name) for name in TREE_FEATURES}
    leaf = leaf_index(tree, prefix="_")
    if complete_only:
        leaf = when(has_features(TREE_FEATURES), leaf)
    with_leaf_df = evaluate_once(access.withColumns(feature_columns), "_leaf", leaf)
    probability = lookup_leaf_value(probabilities, "double", col("_leaf"))
    prediction_columns = {
        "leaf_id": lookup_leaf_value(
            [leaf.node_id for leaf in tree.leaves], "bigint", col("_leaf")
        ),
        "probability": probability,
        "malicious": (probability > threshold).cast("int"),
    }
    return with_leaf_df.withColumns(prediction_columns).drop("_leaf", *feature_columns)


def predict(samples: DataFrame, tree: AnyTree) -> DataFrame:
    """Run ``score_requests`` on labelled rows, keeping ``malicious`` as the label and adding ``prediction``."""
    scored_df = score_requests(samples.withColumnRenamed("malicious", "_label"), tree)
    return scored_df.withColumnRenamed("malicious", "prediction").withColumnRenamed(
        "_label", "malicious"
    )


def malicious_counts(scored_df: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Count total ``requests`` and ``flagged`` requests per window, as rows of the malicious result table."""
    count_exprs = [
        count("*").alias("requests"),
        count_if(col("malicious") == 1).alias("flagged"),
    ]
    windowed_df = tumbling_aggregate(scored_df, size_ms, [], count_exprs)
    return windowed_df.select(
        *window_key_columns(col("window_end_ms")), "requests", "flagged"
    )


def flags_cell(tree: Tree) -> Column:
    """Return whether the tree flags a row already encoded by ``tree_feature_column``; null if no leaf is reached."""
    return lookup_leaf_value(
        [leaf.count1 > leaf.count0 for leaf in tree.leaves], "boolean", leaf_index(tree)
    )


def leaf_index(tree: Tree, prefix: str = "") -> Column:
    """Return the index of a row's leaf in ``tree.leaves``, or -1 if no leaf is reached.

    Each feature is read from ``<prefix><name>``, which must hold its ``tree_feature_column`` value.
    """
    column_by_feature = {
        node.feature: prefix + node.feature
        for node in tree.nodes
        if node.feature != ALWAYS
    }
    if not column_by_feature:
        return lit(0)
    if len(tree.nodes) <= MAX_CASE_NODES and tree.depth <= MAX_CASE_DEPTH:
        return _nested_case(tree, column_by_feature)
    return _array_walk(tree, column_by_feature)


def lookup_leaf_value(values: list, type_name: str, number: Column) -> Column:
    """Look up the value at a ``leaf_index``, returning null for -1."""
    # A JSON literal is constant-folded into an array once, whereas a list would be planned element by element.
    return get(from_json(lit(json.dumps(values)), f"array<{type_name}>"), number)


def _join_leaves(
    top_scored_df: DataFrame, leaves_df: DataFrame, threshold: float
) -> DataFrame:
    """Range-join each request to the leaf in its subtree (``gate_id``) whose bounds contain all its features."""
    feature_columns = {f"_{name}": tree_feature_column(name) for name in TREE_FEATURES}
    range_condition = " AND ".join(
        f"({bound}_{name} IS NULL OR _{name} {op} {bound}_{name})"
        for name in TREE_FEATURES
        for bound, op in (("above", ">"), ("up_to", "<="))
    )
    requests_df = top_scored_df.withColumnRenamed("leaf_id", "_gate").withColumns(
        feature_columns
    )
    with_leaf_df = requests_df.join(
        leaves_df, expr(f"_gate = gate_id AND {range_condition}"), "left"
    )
    probability = expr("count1 / (count0 + count1)")
    prediction_columns = {
        "probability": probability,
        "malicious": (probability > threshold).cast("int"),
    }
    return with_leaf_df.withColumns(prediction_columns).select(*top_scored_df.columns)


def _nested_case(tree: Tree, column_by_feature: Mapping[str, str]) -> Column:
    leaf_indices = {leaf.node_id: index for index, leaf in enumerate(tree.leaves)}

    def build_case_sql(node: Node, null_checked: frozenset[str]) -> str:
        if node.node_id in leaf_indices:
            return str(leaf_indices[node.node_id])
        *conditional_children, default_child = tree.children(node)
        branches = []
        for child in conditional_children:
            column = column_by_feature[child.feature]
            if column not in null_checked:
                branches.append(f"WHEN {column} IS NULL THEN -1")
                null_checked |= {column}
            threshold_sql = (
                f"{child.threshold!r}D"
                if math.isfinite(child.threshold)
                else f"double('{child.threshold}')"
            )
            branches.append(
                f"WHEN {column} <= {threshold_sql} THEN {build_case_sql(child, null_checked)}"
            )
        else_sql = build_case_sql(default_child, null_checked)
        return (
            f"CASE {' '.join(branches)} ELSE {else_sql} END" if branches else else_sql
        )

    # Wrapping the CASE in a lambda forces interpreted evaluation. Codegen would produce a method too long
    # for the JVM to JIT-compile, which runs about three times slower.
    return expr(
        f"transform(array(0), unused -> {build_case_sql(tree.root, frozenset())})[0]"
    )


def _array_walk(tree: Tree, column_by_feature: Mapping[str, str]) -> Column:
    # The first num_leaves entries are the leaves. The rest are splits: (feature, threshold, left, right).
    num_leaves = len(tree.leaves)
    features = list(column_by_feature)
    index_by_id = {leaf.node_id: index for index, leaf in enumerate(tree.leaves)}
    flat_nodes = [(0, 0.0, 0, 0)] * num_leaves
    for node in reversed(tree.nodes):
        if node.node_id not in index_by_id:
            *conditional_children, default_child = tree.children(node)
            else_idx = index_by_id[default_child.node_id]
            for child in reversed(conditional_children):
                flat_nodes.append(
                    (
                        features.index(child.feature),
                        child.threshold,
                        index_by_id[child.node_id],
                        else_idx,
                    )
                )
                else_idx = len(flat_nodes) - 1
            index_by_id[node.node_id] = else_idx
    feature, threshold, left_child, right_child = map(np.array, zip(*flat_nodes))
    root_idx = index_by_id[tree.root.node_id]

    @pandas_udf("int")
    def traverse_tree(batch: pd.DataFrame) -> pd.Series:
        values = batch.to_numpy(np.float64)
        node_idx = np.full(len(values), root_idx)
        active_rows = np.flatnonzero(node_idx >= num_leaves)
        while len(active_rows):
            current_idx = node_idx[active_rows]
            value = values[active_rows, feature[current_idx]]
            next_idx = np.where(
                value <= threshold[current_idx],
                left_child[current_idx],
                right_child[current_idx],
            )
            node_idx[active_rows] = np.where(np.isnan(value), -1, next_idx)
            active_rows = active_rows[node_idx[active_rows] >= num_leaves]
        return pd.Series(node_idx)

    return traverse_tree(struct(*column_by_feature.values()))

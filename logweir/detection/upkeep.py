"""Monitor, prune and explain a deployed tree. Requests are scanned once; all other work scales with tree size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from logweir.detection.evaluation import count_labels_per_leaf
from logweir.detection.scoring import score_requests
from logweir.detection.tree import ALWAYS, Tree
from logweir.session import create_small_dataframe

Bounds = dict[str, tuple[float | None, float | None]]


def refresh_counts(samples: DataFrame, tree: Tree) -> DataFrame:
    """Return each node's depth and the label counts (``seen0``, ``seen1``) of the samples in its subtree."""
    sample_counts = _count_labels_per_node(samples, tree)
    rows = [
        (node.node_id, tree.depth_of[node.node_id], *sample_counts[node.node_id])
        for node in tree.nodes
    ]
    nodes = create_small_dataframe(
        samples.sparkSession,
        rows,
        "node_id bigint, tree_depth int, seen0 bigint, seen1 bigint",
    )
    return nodes.withColumn("probability", expr("try_divide(seen1, seen0 + seen1)"))


def prune(samples: DataFrame, tree: Tree) -> tuple[DataFrame, Tree]:
    """Apply reduced-error pruning: replace a subtree with a leaf unless that increases ``errors`` on the samples.

    Returns a report on the remaining nodes, and the pruned tree.
    """
    sample_counts = _count_labels_per_node(samples, tree)
    train_counts = tree.subtree_counts()
    errors, leaf_ids = {}, set()
    for node in reversed(tree.nodes):
        (count0, count1), (seen0, seen1) = (
            train_counts[node.node_id],
            sample_counts[node.node_id],
        )
        leaf_errors = seen0 if count1 > count0 else seen1
        child_errors = [errors[child.node_id] for child in tree.children(node)]
        if not child_errors or leaf_errors <= sum(child_errors):
            leaf_ids.add(node.node_id)
        errors[node.node_id] = (
            leaf_errors if node.node_id in leaf_ids else sum(child_errors)
        )
    pruned = tree.cut(leaf_ids)
    rows = [
        (
            node.node_id,
            node.parent_id,
            node.node_id in leaf_ids,
            *train_counts[node.node_id],
            errors[node.node_id],
        )
        for node in pruned.nodes
    ]
    schema = "node_id bigint, parent_id bigint, is_leaf boolean, count0 bigint, count1 bigint, errors bigint"
    return create_small_dataframe(samples.sparkSession, rows, schema), pruned


def explain_flags(access: DataFrame, tree: Tree) -> DataFrame:
    """Return the feature bounds and flagged count (``requests``) of each leaf that flags at least one request."""
    bounds = _bounds(tree)
    rules = create_small_dataframe(
        access.sparkSession,
        [
            (leaf.node_id, name, *limits)
            for leaf in tree.leaves
            for name, limits in bounds[leaf.node_id].items()
        ],
        "leaf_id bigint, feature string, greater_than double, at_most double",
    )
    flagged = score_requests(access, tree).filter("malicious = 1")
    return rules.join(
        flagged.groupBy("leaf_id").agg(count("*").alias("requests")), "leaf_id"
    )


def _count_labels_per_node(
    samples: DataFrame, tree: Tree
) -> dict[int, tuple[int, int]]:
    leaf_counts = {
        leaf_id: (seen0, seen1)
        for leaf_id, seen0, seen1 in count_labels_per_leaf(samples, tree).collect()
    }
    return tree.subtree_counts(leaf_counts)


def _bounds(tree: Tree) -> dict[int, Bounds]:
    """Compute each node's feature bounds. Passed tests set upper bounds and failed tests set lower bounds."""
    bounds: dict[int, Bounds] = {tree.root.node_id: {}}
    for node in tree.nodes:
        remaining_bounds = dict(bounds[node.node_id])
        for child in tree.children(node):
            bounds[child.node_id] = dict(remaining_bounds)
            if child.feature != ALWAYS:
                lower, upper = remaining_bounds.get(child.feature, (None, None))
                threshold = child.threshold
                bounds[child.node_id][child.feature] = (
                    lower,
                    threshold if upper is None else min(upper, threshold),
                )
                remaining_bounds[child.feature] = (
                    threshold if lower is None else max(lower, threshold),
                    upper,
                )
    return bounds

"""An in-memory classification tree, and the node table format used to store and exchange it."""

import math
from collections import defaultdict
from collections.abc import Container, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from logweir.detection.features import TREE_FEATURES
from logweir.session import scoped_settings, create_small_dataframe
from logweir.sources.versions import load_table, save_table
from logweir.storage import Folder

Counts = tuple[int, int]

ALWAYS = "always"

NODE_SCHEMA = (
    "node_id bigint, parent_id bigint, child_order int, feature string, threshold double, "
    "count0 bigint, count1 bigint"
)

# A Tree is serialized with every scoring task. Larger trees are scored from their table; see ``tree_table``.
MAX_NODES = 2**19


class Node(NamedTuple):
    """A tree node. Requests are routed to the first child whose feature is ``always`` or at most its threshold.

    A leaf stores its benign and malicious training row counts. Counts on internal nodes are unused.
    """

    node_id: int
    parent_id: int
    child_order: int
    feature: str
    threshold: float
    count0: int
    count1: int


class Tree:
    """A validated classification tree. Raises ``ValueError`` unless the nodes form exactly one complete tree."""

    def __init__(self, nodes: Iterable[Iterable]):
        input_nodes = [Node(*node) for node in nodes]
        node_ids = {node.node_id for node in input_nodes}
        _require(not any(None in node for node in input_nodes), "it holds nulls")
        _require(len(node_ids) == len(input_nodes), "node ids repeat")
        roots = [node for node in input_nodes if node.parent_id not in node_ids]
        _require(len(roots) == 1, f"it has {len(roots)} roots")
        _require(roots[0].feature == ALWAYS, "the root has a test")

        self._children: dict[int, list[Node]] = defaultdict(list)
        for node in sorted(input_nodes, key=lambda node: node.child_order):
            self._children[node.parent_id].append(node)
        self.root = roots[0]
        self.depth_of = {self.root.node_id: 0}
        # Breadth-first order, so parents come before their children.
        self.nodes = [self.root]
        for node in self.nodes:
            _validate_node(node, self.children(node))
            self.nodes.extend(self.children(node))
            self.depth_of.update(
                {
                    child.node_id: self.depth_of[node.node_id] + 1
                    for child in self.children(node)
                }
            )
        _require(len(self.nodes) == len(input_nodes), "some nodes form a cycle")
        self.leaves = [node for node in self.nodes if not self.children(node)]
        self.depth = max(self.depth_of.values())
        self.training_rows = sum(leaf.count0 + leaf.count1 for leaf in self.leaves)

    @classmethod
    def from_table(cls, nodes_df: DataFrame) -> "Tree":
        if (rows := collect_nodes_if_small(nodes_df)) is None:
            raise ValueError(
                f"a tree of over {MAX_NODES} nodes is too large to hold in memory; use open_tree"
            )
        return cls(rows)

    @classmethod
    def load(cls, folder: Folder) -> "Tree":
        return cls.from_table(load_table(folder, NODE_SCHEMA))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a single-partition DataFrame, so that the tree is saved as one file."""
        return create_small_dataframe(spark, self.nodes, NODE_SCHEMA).coalesce(1)

    def save(self, folder: Folder) -> None:
        save_table(self.to_table(folder.spark), folder)

    def children(self, node: Node) -> list[Node]:
        """Return the node's children in evaluation order."""
        return self._children.get(node.node_id, [])

    def subtree_counts(
        self, leaf_counts: Mapping[int, Counts] | None = None
    ) -> dict[int, Counts]:
        """Sum the label counts over each node's subtree, using ``leaf_counts`` instead of the stored counts if given."""
        counts = {
            leaf.node_id: (
                (leaf.count0, leaf.count1)
                if leaf_counts is None
                else leaf_counts.get(leaf.node_id, (0, 0))
            )
            for leaf in self.leaves
        }
        for node in reversed(self.nodes):
            if child_counts := [counts[child.node_id] for child in self.children(node)]:
                counts[node.node_id] = tuple(map(sum, zip(*child_counts)))
        return counts

    def cut(self, node_ids: Container[int]) -> "Tree":
        """Return a pruned tree in which the given nodes become leaves with their subtrees' total counts."""
        counts = self.subtree_counts()
        retained_nodes, stack = [], [self.root]
        while stack:
            node = stack.pop()
            if node.node_id in node_ids:
                count0, count1 = counts[node.node_id]
                retained_nodes.append(node._replace(count0=count0, count1=count1))
            else:
                retained_nodes.append(node)
                stack.extend(self.children(node))
        return Tree(retained_nodes)

    def limited(self, max_depth: int) -> "Tree":
        return self.cut(
            {node_id for node_id, depth in self.depth_of.items() if depth == max_depth}
        )


def collect_nodes_if_small(
    nodes_df: DataFrame, max_nodes: int = MAX_NODES
) -> list | None:
    """Collect a node table to the driver, or return None if it has more than ``max_nodes`` rows."""
    # By default, take() computes a single partition before starting on the others.
    with scoped_settings(
        nodes_df.sparkSession, {"spark.sql.limit.initialNumPartitions": "64"}
    ):
        rows = nodes_df.select(*Node._fields).take(max_nodes + 1)
    return rows if len(rows) <= max_nodes else None


def _validate_node(node: Node, children: list[Node]) -> None:
    if not children:
        has_valid_counts = (
            min(node.count0, node.count1) >= 0 and node.count0 + node.count1 > 0
        )
        _require(has_valid_counts, f"leaf {node.node_id} has no valid counts")
        return
    *conditional_children, default_child = children
    child_orders = {child.child_order for child in children}
    _require(
        len(child_orders) == len(children),
        f"children of node {node.node_id} share a child_order",
    )
    _require(
        default_child.feature == ALWAYS,
        f"the last child of node {node.node_id} does not take all that is left",
    )
    for child in conditional_children:
        has_valid_predicate = child.feature in TREE_FEATURES and not math.isnan(
            child.threshold
        )
        _require(has_valid_predicate, f"node {child.node_id} has no valid test")


def _require(condition: bool, reason: str) -> None:
    if not condition:
        raise ValueError(f"the node table is not one complete tree: {reason}")

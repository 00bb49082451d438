import math
from collections import Counter

import numpy as np
import pytest

from logweir.detection import scoring, upkeep
from logweir.detection.pmml import tree_from_pmml, tree_to_pmml
from logweir.detection.scoring import score_requests
from logweir.detection.tree import Node, Tree
from logweir.detection.tree_table import open_tree
from logweir.sources.tables import DatasetReader
from tests.builders import SMALL_TREE, T0, access_frame, request, rows, make_samples_df
from tests.trees import get_decision_path

ROOT = Node(1, 0, 0, "always", 0.0, 0, 0)
LEFT = Node(2, 1, 0, "http_code", 1.0, 1, 0)
RIGHT = Node(3, 1, 1, "always", 0.0, 0, 1)


@pytest.fixture(params=["nested case", "array walk"])
def either_scorer(request, monkeypatch):
    if request.param == "array walk":
        monkeypatch.setattr(scoring, "MAX_CASE_NODES", 0)


@pytest.fixture(scope="module")
def recording(spark, data_dir) -> DatasetReader:
    return DatasetReader(spark, data_dir / "sf0.01")


@pytest.mark.parametrize(
    ("nodes", "fault"),
    [
        ([], "0 roots"),
        ([ROOT, LEFT, RIGHT, RIGHT], "ids repeat"),
        ([ROOT, LEFT, RIGHT._replace(parent_id=9)], "2 roots"),
        ([LEFT], "the root has a test"),
        ([ROOT, LEFT], "all that is left"),
        ([ROOT, LEFT, RIGHT._replace(child_order=0)], "share a child_order"),
        ([ROOT, LEFT._replace(feature="always"), RIGHT], "no valid test"),
        ([ROOT, LEFT._replace(feature="ip"), RIGHT], "no valid test"),
        ([ROOT, LEFT._replace(threshold=math.nan), RIGHT], "no valid test"),
        ([ROOT, LEFT._replace(threshold=None), RIGHT], "nulls"),
        ([ROOT, LEFT._replace(count0=0), RIGHT], "no valid counts"),
        ([ROOT, LEFT, RIGHT, RIGHT._replace(node_id=4, parent_id=4)], "cycle"),
    ],
)
def test_rejects_invalid_node_tables(nodes, fault):
    with pytest.raises(ValueError, match=fault):
        Tree(nodes)


def test_ties_are_not_flagged_and_only_nulls_on_decision_path_propagate(
    spark, either_scorer
):
    events = [
        request(user_agent=None, at=None),
        request(http_code=403),
        request(http_code=404),
        request(http_code=404, user_agent="Wget"),
        request(http_code=404, user_agent=None),
        request(http_code=None),
    ]
    scored_df = score_requests(access_frame(spark, events), SMALL_TREE)
    predictions = [
        row[1:]
        for row in rows(scored_df, "access_id", "leaf_id", "probability", "malicious")
    ]
    assert predictions == [
        (2, 0.0, 0),
        (4, 0.5, 0),
        (5, 0.75, 1),
        (6, 1.0, 1),
        (None,) * 3,
        (None,) * 3,
    ]
    strict_df = score_requests(
        access_frame(spark, events), SMALL_TREE, threshold=0.75, complete_only=True
    )
    assert [row[1] for row in rows(strict_df, "access_id", "malicious")] == [
        None,
        0,
        0,
        1,
        None,
        None,
    ]


def test_features_are_compared_as_32_bit_floats(spark, work, either_scorer):
    threshold = float(np.float32(T0))
    tree = Tree([ROOT, LEFT._replace(feature="ts_ms", threshold=threshold), RIGHT])
    access_frame(
        spark,
        [request(ts_ms=int(threshold) + offset_ms) for offset_ms in (65_535, 65_537)],
    ).write.parquet((work / "events").path)
    scored_df = score_requests(spark.read.parquet((work / "events").path), tree)
    assert rows(scored_df, "access_id", "leaf_id") == [(1, 2), (2, 3)]


def test_degenerate_trees(spark, either_scorer):
    events_df = access_frame(spark, [request()])
    trees = {
        1: [ROOT._replace(count1=1)],
        2: [ROOT, LEFT._replace(threshold=math.inf), RIGHT],
        4: [
            ROOT,
            LEFT._replace(threshold=-math.inf),
            RIGHT,
            RIGHT._replace(node_id=4, parent_id=3),
        ],
    }
    for leaf_id, nodes in trees.items():
        assert rows(score_requests(events_df, Tree(nodes)), "leaf_id") == [(leaf_id,)]


def test_refresh_counts_handles_very_deep_trees(spark):
    depth = 3_000
    nodes = [ROOT]
    for level in range(1, depth + 1):
        nodes.append(Node(-level, level, 0, "http_code", float(level), 1, 0))
        nodes.append(Node(level + 1, level, 1, "always", 0.0, 0, 1))
    samples_df = make_samples_df(
        spark, [request(http_code=code, malicious=1) for code in (1, depth, depth + 1)]
    )
    refreshed = {
        row[0]: row[1:4] for row in rows(upkeep.refresh_counts(samples_df, Tree(nodes)))
    }
    assert (refreshed[1], refreshed[2], refreshed[-depth]) == (
        (0, 0, 3),
        (1, 0, 2),
        (depth, 0, 1),
    )


def test_scoring_matches_reference_traversal(recording, either_scorer):
    tree = recording.tree()
    for event in (
        score_requests(recording.read("access_events").drop("arrived_at"), tree)
        .toArrow()
        .to_pylist()
    ):
        path = get_decision_path(tree, event)
        assert event["leaf_id"] == (path[-1].node_id if path else None)


def test_table_backed_scoring_matches_in_memory_scoring(recording):
    tree = recording.tree().limited(6)
    score_columns = ("access_id", "leaf_id", "probability", "malicious")
    tree_table = open_tree(tree.to_table(recording.spark), max_nodes=12)
    access_df = recording.read("access_events")
    assert 1 < len(tree_table.top.nodes) <= 12 < len(tree.nodes)
    assert rows(score_requests(access_df, tree_table), *score_columns) == rows(
        score_requests(access_df, tree), *score_columns
    )


def test_pruning_matches_recursive_reference(recording, work):
    tree = recording.tree()
    samples_df = recording.read("labelled_requests")
    samples = samples_df.toArrow().to_pylist()
    label_counts = Counter(
        (node.node_id, sample["malicious"])
        for sample in samples
        for node in get_decision_path(tree, sample)
    )

    def prune_subtree(node: Node) -> list[tuple]:
        subtrees = [prune_subtree(child) for child in tree.children(node)]
        subtree_stats = [subtree[0][3:] for subtree in subtrees] or [
            (node.count0, node.count1, math.inf)
        ]
        count0, count1, subtree_errors = map(sum, zip(*subtree_stats))
        leaf_errors = label_counts[node.node_id, 0 if count1 > count0 else 1]
        descendants = (
            []
            if leaf_errors <= subtree_errors
            else [row for subtree in subtrees for row in subtree]
        )
        return [
            (
                node.node_id,
                node.parent_id,
                leaf_errors <= subtree_errors,
                count0,
                count1,
                min(leaf_errors, subtree_errors),
            ),
            *descendants,
        ]

    report_df, pruned_tree = upkeep.prune(samples_df, tree)
    assert rows(report_df) == sorted(prune_subtree(tree.root))
    assert 1 < len(pruned_tree.nodes) == report_df.count() < len(tree.nodes)
    pruned_tree.save(work)
    assert Tree.load(work).nodes == pruned_tree.nodes
    assert pruned_tree.training_rows == tree.training_rows


def test_explain_flags_derives_bounds_from_true_and_false_predicates(spark):
    events_df = access_frame(
        spark, [request(http_code=404), request(http_code=404), request(http_code=403)]
    )
    expected = [
        (5, "agent_code", None, 5_242_880.0, 2),
        (5, "http_code", 403.5, None, 2),
    ]
    assert rows(upkeep.explain_flags(events_df, SMALL_TREE)) == expected


def test_pmml_round_trip_preserves_structure_predicates_and_counts(recording):
    def summarize_nodes(tree: Tree) -> list[tuple]:
        return [(*node[3:], len(tree.children(node))) for node in tree.nodes]

    assert summarize_nodes(
        tree_from_pmml(tree_to_pmml(recording.tree()))
    ) == summarize_nodes(recording.tree())


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ("lessOrEqual", "greaterThan"),
        ("httpCode", "bytes"),
        ("TreeModel", "MiningModel"),
        ('"10"', '"1.5"'),
    ],
)
def test_rejects_unsupported_pmml(old, new):
    with pytest.raises(ValueError):
        tree_from_pmml(tree_to_pmml(SMALL_TREE).replace(old, new))

import json
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import spark_partition_id

from logweir.detection.bayes import train_naive_bayes
from logweir.detection.evaluation import confusion_matrix, evaluate, persist_model
from logweir.detection.features import TREE_FEATURES
from logweir.detection.growing import aggregate_feature_cells, grow_tree, train_tree
from logweir.detection.labels import risk_score, train_test_split, add_weak_labels
from logweir.detection.mllib import compare_classifiers, train_binned_tree
from logweir.detection.scoring import predict
from logweir.detection.selection import cross_validate_depth, evaluate_time_holdout
from logweir.detection.tree import Tree
from logweir.jobs import training
from logweir.operators.frames import cached, number_duplicates
from logweir.plans import training as queries
from logweir.sources.tables import DatasetReader
from tests.builders import (
    TRUSTED_USER_AGENT,
    SMALL_TREE,
    T0,
    access_frame,
    request,
    rows,
    make_samples_df,
    write_lines,
)
from tests.trees import extract_tree_features


def generate_noisy_samples(num_samples: int) -> list[dict]:
    rng = random.Random(11)
    samples = []
    for _ in range(num_samples):
        status = rng.choice([200, 200, 301, 404, 500, None])
        sample = request(
            at=rng.randrange(1_000_000),
            http_code=status,
            http_method=rng.choice(["GET", "PUT", "DELETE"]),
            user_agent=rng.choice(["", "-", "é", TRUSTED_USER_AGENT]),
        )
        samples.append(
            sample | {"malicious": int(rng.random() < (0.8 if status == 404 else 0.15))}
        )
    return samples


def compute_gini_impurity(*subsets: list[dict]) -> Fraction:
    label_counts = [Counter(row["malicious"] for row in subset) for subset in subsets]
    return sum(
        Fraction(counts[0] * counts[1], counts.total()) for counts in label_counts
    )


def split_samples(
    samples: list[dict], feature: str, threshold: float
) -> tuple[list[dict], list[dict]]:
    return [row for row in samples if row[feature] <= threshold], [
        row for row in samples if row[feature] > threshold
    ]


def assert_greedy_gini_tree(
    tree: Tree, samples: list[dict], max_depth: int | None = None
) -> None:
    """Assert that every split minimizes weighted Gini impurity and every leaf meets a stopping criterion."""
    encoded = (
        extract_tree_features(sample) | {"malicious": sample["malicious"]}
        for sample in samples
    )
    queue = [(tree.root, [row for row in encoded if None not in row.values()])]
    assert (
        tree.root[1:5] == (0, 0, "always", 0.0)
        and min(node.node_id for node in tree.nodes) > 0
    )
    for node, node_samples in queue:
        label_counts = Counter(row["malicious"] for row in node_samples)
        feature_values = {
            feature: sorted({row[feature] for row in node_samples})
            for feature in TREE_FEATURES
        }
        splits = [
            (name, (low + high) / 2)
            for name, values in feature_values.items()
            for low, high in zip(values, values[1:])
        ]
        if (
            len(label_counts) == 1
            or not splits
            or tree.depth_of[node.node_id] == max_depth
        ):
            assert (tree.children(node), node.count0, node.count1) == (
                [],
                label_counts[0],
                label_counts[1],
            )
            continue
        left, right = tree.children(node)
        assert (node.count0, node.count1, left.child_order, *right[2:5]) == (
            0,
            0,
            0,
            1,
            "always",
            0.0,
        )
        assert (left.feature, left.threshold) in splits
        subsets = split_samples(node_samples, left.feature, left.threshold)
        assert compute_gini_impurity(*subsets) == min(
            compute_gini_impurity(*split_samples(node_samples, *split))
            for split in splits
        )
        queue.extend(zip((left, right), subsets))


@pytest.mark.parametrize(
    ("max_depth", "task_cells"),
    [(None, 1_000), (3, 1_000), (0, 1_000), (None, 150), (2, 1)],
    ids=str,
)
def test_tree_splits_are_exact_regardless_of_partitioning(spark, max_depth, task_cells):
    samples = generate_noisy_samples(400)
    with cached(aggregate_feature_cells(make_samples_df(spark, samples))) as cells_df:
        tree = Tree.from_table(
            grow_tree(cells_df, max_depth=max_depth, task_cells=task_cells)
        )
    assert_greedy_gini_tree(tree, samples, max_depth)


def test_training_is_distributed_even_when_cells_fit_in_one_task(spark, monkeypatch):
    monkeypatch.setattr("logweir.detection.growing.MIN_TASK_CELLS", 50)
    samples = generate_noisy_samples(400)
    with cached(aggregate_feature_cells(make_samples_df(spark, samples))) as cells_df:
        nodes = grow_tree(cells_df).withColumn("task", spark_partition_id()).collect()
    assert len({node.task for node in nodes if node.node_id > 2**32}) > 1
    assert_greedy_gini_tree(Tree(node[:-1] for node in nodes), samples)


def test_full_tree_has_exact_splits_on_recorded_dataset(spark, data_dir):
    samples = (
        DatasetReader(spark, data_dir / "sf0.001")
        .read("labelled_requests")
        .toArrow()
        .to_pylist()
    )
    assert_greedy_gini_tree(
        Tree.from_table(queries.grow_full_tree(spark, data_dir / "sf0.001")), samples
    )


def test_tree_makes_zero_gain_split_to_learn_xor(spark):
    xor_cases = [(200, "GET", 1), (200, "PUT", 0), (404, "GET", 0), (404, "PUT", 1)]
    samples = [
        request(http_code=code, http_method=method, malicious=label)
        for code, method, label in xor_cases
    ]
    assert len(train_tree(make_samples_df(spark, samples)).leaves) == 4


@pytest.mark.parametrize("fit", [train_tree, train_binned_tree])
def test_tree_learns_noise_free_rule_and_reloads_unchanged(spark, work, fit):
    clean_samples = [
        sample | {"malicious": int(sample["http_code"] == 404)}
        for sample in generate_noisy_samples(400)
    ]
    train_df, test_df = train_test_split(
        make_samples_df(spark, clean_samples), "sample_id", test_share=0.25
    )
    tree = fit(train_df)
    reloaded = persist_model(tree, work)
    assert reloaded.nodes == tree.nodes
    assert reloaded.training_rows == train_df.filter("http_code IS NOT NULL").count()
    assert evaluate(predict(test_df, reloaded)) == (
        test_df.filter("http_code = 404").count(),
        1.0,
    )


def test_cross_validation_breaks_ties_by_smallest_depth(spark):
    clean_samples = [
        sample | {"malicious": int(sample["http_code"] == 404)}
        for sample in generate_noisy_samples(400)
    ]
    report_df, tree = cross_validate_depth(
        make_samples_df(spark, clean_samples), "sample_id", depths=(9, 1, 2)
    )
    assert rows(report_df.filter("is_best"), "max_depth", "fold", "accuracy") == [
        (2, fold, 1.0) for fold in range(3)
    ]
    assert report_df.groupBy().sum("test_rows").first()[0] == 3 * tree.training_rows


def test_training_without_usable_rows_raises(spark):
    unusable_df = make_samples_df(spark, [request(http_code=None, malicious=1)])
    with pytest.raises(ValueError, match="no rows"):
        train_tree(unusable_df)
    with pytest.raises(ValueError, match="no rows"):
        train_naive_bayes(unusable_df).score(unusable_df)


def test_jobs_without_usable_rows_return_none_and_save_no_model(spark, work):
    unusable_df = make_samples_df(spark, [request(http_code=None, malicious=1)])
    for job in (training.train_tree_job, training.train_bayes_job):
        model, predictions_df, evaluation = job(unusable_df, work)
        assert (
            model,
            rows(predictions_df, "sample_id", "probability", "prediction"),
            evaluation,
        ) == (None, [], (0, None))
    assert rows(training.grow_full_tree(unusable_df, work)) == work.names() == []
    assert (
        rows(evaluate_time_holdout(unusable_df, T0).drop("feature_set"))
        == [(0, 0, None, 0, None)] * 2
    )
    report_df, tree = cross_validate_depth(unusable_df, "sample_id")
    assert (rows(report_df, "test_rows", "accuracy"), tree) == ([(0, None)] * 9, None)


def test_duplicate_dump_lines_get_unique_ids_and_deterministic_draws(work):
    dump_dir = write_lines(
        work / "dump", "part", [json.dumps({"httpCode": 404, "malicious": 1})] * 1_000
    )
    first, second = (
        rows(
            training.label_event_dump(dump_dir, work / run, TRUSTED_USER_AGENT),
            "sample_id",
            "draw",
        )
        for run in "ab"
    )
    assert first == second and len(dict(first)) == 1_000
    assert Counter(draw for _, draw in first) == pytest.approx(
        dict.fromkeys(range(1, 11), 100), abs=47
    )
    assert (
        training.load_samples(dump_dir).select("sample_id").distinct().count() == 1_000
    )


def test_duplicates_are_numbered_consecutively_across_chunks(spark):
    numbered_df = number_duplicates(
        spark.range(11).selectExpr("IF(id < 9, NULL, 1) AS key"), run_length=4
    )
    assert rows(numbered_df) == [*((None, i) for i in range(9)), (1, 0), (1, 1)]


def test_metrics_are_null_without_test_rows(spark):
    samples_df = make_samples_df(
        spark, [request(malicious=1), request(http_code=None, malicious=0)]
    )
    assert (
        rows(evaluate_time_holdout(samples_df, T0 + 1).drop("feature_set"))
        == [(1, 0, None, 0, None)] * 2
    )
    assert rows(
        confusion_matrix(predict(samples_df.filter("sample_id = 2"), SMALL_TREE))
    ) == [(1, 0, 0, 0, 0, 0, None, None)]


@pytest.mark.parametrize("max_broadcast", [100, 0], ids=["broadcast", "salted"])
def test_naive_bayes_matches_hand_computed_probabilities(spark, work, max_broadcast):
    labelled_codes = [(200, 0), (200, 0), (404, 0), (404, 1), (None, 1)]
    samples_df = make_samples_df(
        spark,
        [request(http_code=code, malicious=label) for code, label in labelled_codes],
    )
    model = persist_model(train_naive_bayes(samples_df), work)
    events_df = access_frame(
        spark, [request(http_code=code) for code in (404, 500, None)]
    )
    actual = rows(
        model.score(events_df, max_broadcast=max_broadcast), "access_id", "probability"
    )

    def approx_posterior(malicious: float, benign: float):
        return pytest.approx(malicious / (malicious + benign))

    assert actual == [
        (1, approx_posterior(1 / 4 * 2 / 3, 3 / 4 * 2 / 5)),
        (2, approx_posterior(1 / 4 * 1 / 3, 3 / 4 * 1 / 5)),
        (3, None),
    ]


@pytest.mark.parametrize(
    ("labels", "expected"), [([0, 1] * 7, (0.5, 0)), ([1], (1.0, 1)), ([0], (0.0, 0))]
)
def test_naive_bayes_handles_ties_and_single_class(spark, labels, expected):
    model = train_naive_bayes(
        make_samples_df(spark, [request(malicious=label) for label in labels])
    )
    assert rows(
        model.score(access_frame(spark, [request(http_code=500)])),
        "probability",
        "malicious",
    ) == [expected]


def test_every_classifier_learns_noise_free_rule(spark):
    clean_samples = [
        sample | {"malicious": int(sample["http_code"] in (404, 500))}
        for sample in generate_noisy_samples(600)
    ]
    metrics_df = compare_classifiers(make_samples_df(spark, clean_samples), "sample_id")
    assert (
        rows(metrics_df, "accuracy", "flag_precision", "flag_recall")
        == [(1.0, 1.0, 1.0)] * 6
    )


def test_risk_scores(spark):
    events = [
        request(http_code=500),
        request(http_method="DELETE", http_code=399),
        request(
            http_method="delete", http_code=499, user_agent=TRUSTED_USER_AGENT + " "
        ),
        {},
    ]
    scored_df = risk_score(
        risk_score(access_frame(spark, events), TRUSTED_USER_AGENT),
        TRUSTED_USER_AGENT,
        True,
        "literal",
    )
    assert rows(scored_df, "access_id", "risk_score", "literal") == [
        (1, 0, 0),
        (2, 3, 0),
        (3, 9, 9),
        (4, 1, 1),
    ]


def test_weak_label_positive_rate_increases_with_risk_score(spark):
    labelled_df = add_weak_labels(
        spark.range(50_000).selectExpr("id", "int(id % 10) AS risk_score"), "id"
    )
    positive_rates = [
        rate for _, rate in rows(labelled_df.groupBy("risk_score").avg("malicious"))
    ]
    assert positive_rates == pytest.approx(
        [0, 0, 0.5, 0.7, 0.8, 0.8, 0.9, 0.9, 0.9, 0.9], abs=0.025
    )

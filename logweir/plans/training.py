"""Plans for building training sets, model training and model selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from logweir.detection import (
    bayes,
    evaluation,
    features,
    growing,
    labels,
    mllib,
    selection,
)
from logweir.detection.scoring import predict
from logweir.jobs import training
from logweir.operators.frames import union_by_name
from logweir.plans import sql
from logweir.plans.settings import HOLDOUT_CUTOFF, OWN_AGENT
from logweir.schemas import ACCESS, columns
from logweir.sources import dumps
from logweir.sources.datasets import JsonDataset
from logweir.sources.replay import restore_dump_files
from logweir.sources.tables import DatasetReader
from logweir.storage import create_workspace

READ_EVENT_DUMP_SQL = (
    f"SELECT * FROM {sql.decoded('event_dump', 'line_text', 'line_id', ACCESS)}"
)


def read_event_dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read access events from console dump files."""
    dump = restore_dump_files(
        DatasetReader(spark, sf_dir).read("event_dump"), create_workspace(spark, "dump")
    )
    return (
        dumps.read_event_dump(dump, numbered=True)
        .filter("reason IS NULL")
        .select("line_id", *columns(ACCESS))
    )


LABEL_EVENT_DUMP_SQL = f"""
    SELECT line_id, request_id, {sql.risk()} AS risk_score,
        (1 + {sql.random_bits("label", "line_id")} % 10)::INT AS draw, (draw * risk_score > 10)::INT AS malicious
    FROM ({READ_EVENT_DUMP_SQL})"""


def label_event_dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a weakly labelled training set from a console dump of access events."""
    workspace = create_workspace(spark, "label")
    dump = restore_dump_files(
        DatasetReader(spark, sf_dir).read("event_dump"), workspace / "dump"
    )
    samples = training.label_event_dump(
        dump, workspace / "labelled", OWN_AGENT, numbered=True
    )
    return samples.selectExpr(
        "sample_id AS line_id", "request_id", "risk_score", "draw", "malicious"
    )


RISK_SCORES_SQL = f"""
    SELECT access_id, {sql.risk()} AS risk_score, {sql.risk("http_method")} AS literal_score FROM access_events"""


def risk_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each request's risk score with both the default and the case-sensitive rule."""
    scored = labels.risk_score(
        DatasetReader(spark, sf_dir).read("access_events"), OWN_AGENT
    )
    scored = labels.risk_score(
        scored, OWN_AGENT, case_sensitive=True, name="literal_score"
    )
    return scored.select("access_id", "risk_score", "literal_score")


RISK_SCORE_SQL = f"""
    SELECT {sql.risk()} AS risk_score, count(*) AS samples, avg(malicious) AS malicious_share
    FROM labelled_requests GROUP BY ALL"""


def risk_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the malicious share per risk score to check the scoring rule against the labelled set."""
    return _aggregate_malicious_share(
        labels.risk_score(_read_labelled_requests(spark, sf_dir), OWN_AGENT),
        "risk_score",
    )


WEAK_LABEL_SQL = f"""
    SELECT access_id, {sql.risk()} AS risk_score, (1 + {sql.random_bits("label", "access_id")} % 10)::INT AS draw,
        (draw * risk_score > 10)::INT AS malicious
    FROM access_events"""


def weak_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign weak labels to the live traffic."""
    scored = labels.risk_score(
        DatasetReader(spark, sf_dir).read("access_events"), OWN_AGENT
    )
    return labels.add_weak_labels(scored, "access_id").select(
        "access_id", "risk_score", "draw", "malicious"
    )


BUILD_FEATURES_SQL = f"""
    SELECT sample_id, ts_ms, {sql.code("http_method", 3)} AS method_code, http_code,
        {sql.code("user_agent", 3)} AS agent_code, {sql.code("http_method", 4)} AS method_code4,
        {sql.code("user_agent", 4)} AS agent_code4,
        if(strlen(user_agent[:3]) <= 7, {sql.code("user_agent[:3]", 7)}, NULL) AS agent_code_chars, malicious
    FROM labelled_requests"""


def build_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the labelled requests as numeric features for classifier training."""
    feature_names = [
        *features.TREE_FEATURES,
        "method_code4",
        "agent_code4",
        "agent_code_chars",
    ]
    return features.build_features(
        _read_labelled_requests(spark, sf_dir), feature_names
    ).select("sample_id", *feature_names, "malicious")


PREFIX_CODE_SQL = f"""
    SELECT {sql.code("user_agent", 3)} AS agent_code, count(*) AS samples, avg(malicious) AS malicious_share
    FROM labelled_requests GROUP BY ALL"""


def prefix_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the malicious share of the labelled set per user agent prefix code."""
    return _aggregate_malicious_share(
        features.build_features(_read_labelled_requests(spark, sf_dir), ["agent_code"]),
        "agent_code",
    )


SPLIT_TRAIN_TEST_SQL = (
    f"SELECT sample_id, malicious, {sql.is_test()} AS is_test FROM labelled_requests"
)


def split_train_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a 90/10 train/test split of the labelled set."""
    split = training.split_samples(
        _read_labelled_requests(spark, sf_dir), create_workspace(spark, "split")
    )
    return split.select("sample_id", "malicious", "is_test")


TRAIN_TEST_SPLIT_SQL = f"""
    SELECT if({sql.is_test()}, 'test', 'train') AS part, count(*) AS samples, avg(malicious) AS malicious_share
    FROM labelled_requests GROUP BY ALL"""


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size and malicious share of the training and test sets. The split is not stratified."""
    train, test = labels.train_test_split(
        _read_labelled_requests(spark, sf_dir), "sample_id"
    )
    splits = union_by_name(
        train.withColumn("part", lit("train")), test.withColumn("part", lit("test"))
    )
    return _aggregate_malicious_share(splits, "part")


LABELLED_SET_JSON_SQL = "SELECT * FROM labelled_requests"


def labelled_set_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the labelled set through files that each contain one indented JSON array."""
    return (
        JsonDataset(create_workspace(spark, "samples"), training.SAMPLE, arrays=True)
        .save(_read_labelled_requests(spark, sf_dir))
        .load()
    )


JSON_DATASET_SQL = LABELLED_SET_JSON_SQL


def json_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the labelled set through JSON Lines files, which are splittable."""
    return (
        JsonDataset(create_workspace(spark, "samples"), training.SAMPLE)
        .save(_read_labelled_requests(spark, sf_dir))
        .load()
    )


def train_tree_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold out 10% of the labelled set, train and save a decision tree, and return its predictions."""
    return _build_predictions(
        training.train_tree_job(
            _read_labelled_requests(spark, sf_dir), create_workspace(spark, "tree")
        )
    )


def train_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an MLlib decision tree with binned splits on 90% of the labelled set and return its predictions."""
    workspace = create_workspace(spark, "binned-tree")
    return _build_predictions(
        training.train_tree_job(
            _read_labelled_requests(spark, sf_dir),
            workspace,
            fit=mllib.train_binned_tree,
        )
    )


def grow_full_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a decision tree with exact splits and no depth limit, and return its node table."""
    return training.grow_full_tree(
        _read_labelled_requests(spark, sf_dir), create_workspace(spark, "full-tree")
    )


def persist_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a tree on the full labelled set, and return its node table as a scoring job would load it."""
    tree = growing.train_tree(_read_labelled_requests(spark, sf_dir))
    return evaluation.persist_model(tree, create_workspace(spark, "model")).to_table(
        spark
    )


def tree_depth_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the tree depth by cross-validation and save a tree of that depth."""
    report, best_tree = selection.cross_validate_depth(
        _read_labelled_requests(spark, sf_dir), "sample_id"
    )
    if best_tree is not None:
        best_tree.save(create_workspace(spark, "best-tree"))
    return report


def tree_time_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on earlier requests and test on later ones, with and without time as a feature."""
    return selection.evaluate_time_holdout(
        _read_labelled_requests(spark, sf_dir), HOLDOUT_CUTOFF
    )


BAYES_MODEL_TABLE_SQL = f"SELECT * EXCLUDE (class_rows, denominator) FROM {sql.bayes_model('labelled_requests')}"


def bayes_model_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train categorical naive Bayes on the full labelled set, then save and return the model table."""
    return evaluation.persist_model(
        bayes.train_naive_bayes(_read_labelled_requests(spark, sf_dir)),
        create_workspace(spark, "bayes"),
    ).table


_TRAINING_ROWS = f"(FROM labelled_requests WHERE NOT {sql.is_test()})"

TRAIN_NAIVE_BAYES_SQL = (
    f"SELECT * EXCLUDE (class_rows, denominator) FROM {sql.bayes_model(_TRAINING_ROWS)}"
)


def train_naive_bayes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit naive Bayes on the training split only and return the model table."""
    train, _ = labels.train_test_split(
        _read_labelled_requests(spark, sf_dir), "sample_id"
    )
    return bayes.train_naive_bayes(train).table


TRAIN_BAYES_JOB_SQL = f"""
    SELECT *, count(*) FILTER (is_test AND prediction = 1) OVER () AS positives,
        avg((prediction = malicious)::INT) FILTER (is_test) OVER () AS accuracy
    FROM (
        SELECT sample_id, malicious, {sql.is_test()} AS is_test, probability, (probability > 0.5)::INT AS prediction
        FROM {sql.bayes_probability(_TRAINING_ROWS, "labelled_requests", "sample_id")}
        JOIN labelled_requests USING (sample_id))"""


def train_bayes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold out 10% of the labelled set, train categorical naive Bayes, and return its predictions."""
    return _build_predictions(
        training.train_bayes_job(
            _read_labelled_requests(spark, sf_dir), create_workspace(spark, "bayes")
        )
    )


def compare_bayes_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate five naive Bayes variants and the decision tree on the same test set."""
    return mllib.compare_classifiers(
        _read_labelled_requests(spark, sf_dir), "sample_id"
    )


EVALUATE_SQL = f"""
    SELECT count(*) FILTER (flag = 1) AS positives, avg((flag = malicious)::INT) AS accuracy
    FROM {sql.scored("labelled_requests")}"""


def evaluate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pretrained tree's positive prediction count and accuracy on the labelled set."""
    predictions = predict(
        _read_labelled_requests(spark, sf_dir), DatasetReader(spark, sf_dir).tree()
    )
    return evaluation.confusion_matrix(predictions).select(
        *evaluation.Evaluation._fields
    )


def _read_labelled_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return DatasetReader(spark, sf_dir).read("labelled_requests")


def _aggregate_malicious_share(samples: DataFrame, group_key: str) -> DataFrame:
    return samples.groupBy(group_key).agg(
        count("*").alias("samples"), avg("malicious").alias("malicious_share")
    )


def _build_predictions(result: training.TrainingResult) -> DataFrame:
    positives, accuracy = result.evaluation
    metrics = {
        "positives": lit(positives).cast("bigint"),
        "accuracy": lit(accuracy).cast("double"),
    }
    predictions = result.predictions.select(
        "sample_id", "malicious", "is_test", "probability", "prediction"
    )
    return predictions.withColumns(metrics)

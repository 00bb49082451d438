"""MLlib classifiers trained on the same features: a binned decision tree and four more naive Bayes variants."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    NaiveBayes,
)
from pyspark.ml.feature import CountVectorizer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    get,
    lit,
    posexplode,
)

from logweir.detection.bayes import train_naive_bayes
from logweir.detection.evaluation import persist_model
from logweir.detection.features import (
    BAYES_FEATURES,
    TREE_FEATURES,
    feature,
    has_features,
)
from logweir.detection.growing import MAX_DEPTH, aggregate_feature_cells, train_tree
from logweir.detection.labels import SEED, NoTrainingRows, mark_test_rows
from logweir.detection.scoring import predict
from logweir.detection.tree import ALWAYS, Tree
from logweir.operators.frames import union_by_name
from logweir.session import materialize_result
from logweir.sources.versions import save_table
from logweir.storage import Folder, temporary_workspace


def train_binned_tree(
    samples: DataFrame, max_depth: int = MAX_DEPTH, bins: int = 256, seed: int = SEED
) -> Tree:
    """Fit a tree with at most ``bins`` candidate thresholds per feature, which is cheaper on billions of cells."""
    if samples.filter(has_features(TREE_FEATURES)).isEmpty():
        raise NoTrainingRows
    weighted_df = aggregate_feature_cells(samples).selectExpr(
        "*", "stack(2, 0, count0, 1, count1) AS (label, weight)"
    )
    assembled_df = VectorAssembler(
        inputCols=list(TREE_FEATURES), outputCol="features"
    ).transform(weighted_df)
    estimator = DecisionTreeClassifier(
        weightCol="weight", maxDepth=max_depth, maxBins=bins, seed=seed
    )
    return tree_from_mllib(estimator.fit(assembled_df.filter("weight > 0")))


def tree_from_mllib(model: DecisionTreeClassificationModel) -> Tree:
    """Convert a binary MLlib tree classifier trained on ``TREE_FEATURES``, all continuous, to a ``Tree``."""
    spark = model.write().sparkSession
    with temporary_workspace(spark, "mllib-tree") as model_dir:
        model.save(model_dir.path)
        return Tree.from_table(
            _to_node_table(spark.read.parquet((model_dir / "data").path))
        )


def _to_node_table(nodes_df: DataFrame) -> DataFrame:
    splits_df = nodes_df.filter("leftChild >= 0").select(
        posexplode(array("leftChild", "rightChild")).alias("child_order", "child"),
        (col("id") + 1).alias("parent_id"),
        get(lit(list(TREE_FEATURES)), "split.featureIndex").alias("feature"),
        get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
    )
    return nodes_df.join(splits_df, col("id") == col("child"), "left").selectExpr(
        "id + 1 AS node_id",
        "coalesce(parent_id, 0) AS parent_id",
        "coalesce(child_order, 0) AS child_order",
        f"IF(child_order = 0, feature, '{ALWAYS}') AS feature",
        "IF(child_order = 0, threshold, 0D) AS threshold",
        *(
            f"IF(leftChild < 0, bigint(coalesce(get(impurityStats, {label}), 0)), 0) AS count{label}"
            for label in (0, 1)
        ),
    )


def compare_classifiers(
    samples: DataFrame, key_column: str, seed: int = SEED
) -> DataFrame:
    """Train five naive Bayes variants and the tree on the same split, and return test metrics per ``model``.

    The Gaussian variant treats the feature codes as numeric. The count-based variants use one-hot encoding,
    because a code's magnitude has no meaning.
    """
    marked_df = mark_test_rows(
        samples.filter(has_features(TREE_FEATURES)), key_column, seed=seed
    )
    with temporary_workspace(samples.sparkSession, "classifiers") as temp_dir:
        return materialize_result(_evaluate_classifiers(marked_df, temp_dir))


def _evaluate_classifiers(marked_df: DataFrame, temp_dir: Folder) -> DataFrame:
    train_df = marked_df.filter("NOT is_test")
    test_df = marked_df.filter("is_test").withColumn("weight", lit(1))
    categorical_model = persist_model(
        train_naive_bayes(train_df), temp_dir / "categorical"
    )
    predictions = {
        "categorical": categorical_model.score(test_df, "prediction"),
        "tree": predict(test_df, train_tree(train_df)),
    }

    feature_columns = [feature(name).alias(name) for name in BAYES_FEATURES]
    cells = marked_df.groupBy("is_test", "malicious", *feature_columns).agg(
        count("*").alias("weight")
    )
    tokens = array(*(concat_ws("=", lit(name), name) for name in BAYES_FEATURES))
    cells = save_table(cells, temp_dir / "cells").withColumn("tokens", tokens)
    encoders = [
        CountVectorizer(inputCol="tokens", outputCol="indicators"),
        VectorAssembler(inputCols=list(BAYES_FEATURES), outputCol="codes"),
        # Gaussian naive Bayes smooths by the largest variance, so unscaled text codes would dominate the HTTP status.
        StandardScaler(inputCol="codes", outputCol="numbers"),
    ]
    cells = Pipeline(stages=encoders).fit(cells.filter("NOT is_test")).transform(cells)
    for model_type in ("gaussian", "multinomial", "bernoulli", "complement"):
        vector_column = "numbers" if model_type == "gaussian" else "indicators"
        estimator = NaiveBayes(
            modelType=model_type,
            featuresCol=vector_column,
            labelCol="malicious",
            weightCol="weight",
        )
        predictions[model_type] = estimator.fit(cells.filter("NOT is_test")).transform(
            cells.filter("is_test")
        )

    prediction_dfs = (
        df.selectExpr(
            f"'{name}' AS model", "malicious", "int(prediction) AS prediction", "weight"
        )
        for name, df in predictions.items()
    )
    return (
        union_by_name(*prediction_dfs)
        .groupBy("model")
        .agg(
            expr("sum(weight) AS test_rows"),
            expr("sum(weight * prediction) AS positives"),
            expr(
                "sum(IF(prediction = malicious, weight, 0)) / sum(weight) AS accuracy"
            ),
            expr(
                "try_divide(sum(weight * prediction * malicious), sum(weight * prediction)) AS flag_precision"
            ),
            expr(
                "try_divide(sum(weight * prediction * malicious), sum(weight * malicious)) AS flag_recall"
            ),
        )
    )

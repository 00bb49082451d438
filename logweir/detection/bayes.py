"""Categorical naive Bayes with Laplace (add-one) smoothing, which MLlib lacks. The model is a table of counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, when

from logweir.detection.features import (
    BAYES_FEATURES,
    feature,
    unpivot_features,
    has_features,
)
from logweir.detection.labels import NoTrainingRows, label_counts
from logweir.operators.skew import MAX_BROADCAST_ROWS, join_lookup_table
from logweir.sources.versions import load_table, save_table
from logweir.storage import Folder

MODEL_SCHEMA = "feature string, feature_value bigint, malicious int, samples bigint, log_likelihood double, log_prior double"


class NaiveBayes:
    """Naive Bayes model whose ``table`` has one row per feature, feature value and class seen in training."""

    def __init__(self, table: DataFrame):
        self.table = table

    @classmethod
    def load(cls, folder: Folder) -> "NaiveBayes":
        return cls(load_table(folder, MODEL_SCHEMA))

    def save(self, folder: Folder) -> None:
        save_table(self.table, folder)

    def score(
        self,
        access: DataFrame,
        prediction_col: str = "malicious",
        max_broadcast: int = MAX_BROADCAST_ROWS,
    ) -> DataFrame:
        """Add the malicious-class ``probability`` and a prediction (1 above 0.5); both are null if any feature is null."""
        class_count_exprs = [
            expr(f"sum(IF(malicious = {label}, samples, 0)) AS _count{label}")
            for label in (0, 1)
        ]
        counts = self.table.groupBy(
            "feature", col("feature_value").alias("_value")
        ).agg(*class_count_exprs)
        feature_stats = (
            self.table.groupBy("feature").agg(count("*"), *class_count_exprs).collect()
        )
        if not feature_stats:
            raise NoTrainingRows
        class_counts = feature_stats[0][2:]

        # Cross-multiply by the other class's denominators instead of dividing, so ties stay exact.
        scored = access.withColumns(
            {f"_weight{label}": lit(float(class_counts[label])) for label in (0, 1)}
        )
        for name, row_count, *_ in sorted(feature_stats):
            cardinality = row_count // sum(map(bool, class_counts))
            value_counts = counts.filter(col("feature") == name).drop("feature")
            with_join_key = scored.withColumn("_value", feature(name).cast("bigint"))
            weights = {
                f"_weight{label}": expr(
                    f"_weight{label} * (coalesce(_count{label}, 0) + 1) * {class_counts[1 - label] + cardinality}"
                )
                for label in (0, 1)
            }
            scored = join_lookup_table(
                with_join_key, value_counts, "_value", cardinality, max_broadcast
            ).withColumns(weights)
            scored = scored.drop("_value", "_count0", "_count1")
        has_all_features = has_features([row["feature"] for row in feature_stats])
        probability = when(has_all_features, expr("_weight1 / (_weight0 + _weight1)"))
        output_cols = {
            "probability": probability,
            prediction_col: (probability > 0.5).cast("int"),
        }
        return scored.withColumns(output_cols).drop("_weight0", "_weight1")


def train_naive_bayes(
    samples: DataFrame, features: Sequence[str] = BAYES_FEATURES
) -> NaiveBayes:
    """Train on labelled requests with no null features. The model table is lazily evaluated, so save it before scoring."""
    counts = (
        unpivot_features(
            samples.filter(has_features(features)), features, ["malicious"]
        )
        .groupBy("feature", "feature_value")
        .agg(*label_counts())
    )
    # Safe to broadcast: there is only one row per feature.
    feature_stats = counts.groupBy("feature").agg(
        count("*").alias("distinct_values"),
        F.sum("count0").alias("rows0"),
        F.sum("count1").alias("rows1"),
    )
    table = (
        counts.join(broadcast(feature_stats), "feature")
        .selectExpr(
            "*",
            "stack(2, 0, count0, rows0, 1, count1, rows1) AS (malicious, samples, class_rows)",
        )
        .filter("class_rows > 0")
        .selectExpr(
            "feature",
            "feature_value",
            "malicious",
            "samples",
            "ln((samples + 1) / (class_rows + distinct_values)) AS log_likelihood",
            "ln(class_rows / (rows0 + rows1)) AS log_prior",
        )
    )
    return NaiveBayes(table)

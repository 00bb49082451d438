"""Generate weak labels from a heuristic plus random noise, as a substitute for manually labelled requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lower, when

from logweir.functions.chance import random_bucket, is_sampled

SEED = 42

# Weight of each risk factor in a request's risk score.
DELETE_RISK = 3
CLIENT_ERROR_RISK = 5
UNTRUSTED_AGENT_RISK = 1

# A request is labelled malicious if its score times a random integer from 1 to this value exceeds this value.
NUM_DRAW_VALUES = 10


class NoTrainingRows(ValueError):
    """Raised when no labelled request has all the features that a model requires."""

    def __init__(self) -> None:
        super().__init__("there are no rows to train on")


def risk_score(
    access: DataFrame,
    trusted_agent: str,
    case_sensitive: bool = False,
    name: str = "risk_score",
) -> DataFrame:
    """Add a risk score that sums the weights for a DELETE method, a 4xx status and an untrusted user agent.

    With ``case_sensitive``, only the lowercase method ``delete`` matches.
    """
    method = col("http_method") if case_sensitive else lower("http_method")
    score = (
        when(method == "delete", DELETE_RISK).otherwise(0)
        + when(col("http_code").between(400, 499), CLIENT_ERROR_RISK).otherwise(0)
        + when(col("user_agent") == trusted_agent, 0).otherwise(UNTRUSTED_AGENT_RISK)
    )
    return access.withColumn(name, score)


def add_weak_labels(
    scored_df: DataFrame, key_column: str, seed: int = SEED
) -> DataFrame:
    """Add a seeded random ``draw`` per key, and the ``malicious`` label derived from it and ``risk_score``."""
    with_draw_df = scored_df.withColumn(
        "draw", random_bucket(col(key_column), NUM_DRAW_VALUES, "label", seed) + 1
    )
    return with_draw_df.withColumn(
        "malicious", (col("draw") * col("risk_score") > NUM_DRAW_VALUES).cast("int")
    )


def label_counts(prefix: str = "count") -> list[Column]:
    """Return aggregate expressions that count benign (``<prefix>0``) and malicious (``<prefix>1``) rows."""
    return [
        count_if(col("malicious") == label).alias(f"{prefix}{label}")
        for label in (0, 1)
    ]


def mark_test_rows(
    samples: DataFrame, key_column: str, test_share: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, which is true for a reproducible random sample of keys, independent of label and time."""
    return samples.withColumn(
        "is_test", is_sampled(col(key_column), test_share, "split", seed)
    )


def train_test_split(
    samples: DataFrame, key_column: str, test_share: float = 0.1, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split the samples into training and test sets using ``mark_test_rows``."""
    marked_df = mark_test_rows(samples, key_column, test_share, seed)
    return marked_df.filter("NOT is_test").drop("is_test"), marked_df.filter(
        "is_test"
    ).drop("is_test")

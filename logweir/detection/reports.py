"""Monitoring reports for the detector: flagged sources, and whether the model still fits the traffic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    grouping,
    inline,
    lit,
    struct,
)

from logweir.detection.features import unpivot_features
from logweir.detection.labels import risk_score
from logweir.functions.text import prefix_code
from logweir.functions.times import HOUR_MS, period_start
from logweir.operators.frames import union_by_name


def compare_rule_and_tree(scored_df: DataFrame, trusted_agent: str) -> DataFrame:
    """Count the requests flagged by the tree per hour and rule-based risk score."""
    return (
        risk_score(scored_df.filter("ts_ms IS NOT NULL"), trusted_agent)
        .groupBy(
            period_start(col("ts_ms"), HOUR_MS).alias("hour_start_ms"), "risk_score"
        )
        .agg(
            count("*").alias("requests"),
            count_if(col("malicious") == 1).alias("flagged"),
            count_if(col("malicious").isNull()).alias("unscored"),
        )
        .withColumn("flagged_share", expr("try_divide(flagged, requests - unscored)"))
    )


def summarize_flagged_sources(scored_df: DataFrame) -> DataFrame:
    """Summarize each flagged IP: request counts, plus the time range, paths and top agent of its flagged requests.

    A scanner has a high ``flagged_share`` over many paths; a busy gateway has a low one.
    """
    flagged_exprs = (
        f"IF(malicious = 1, {name}, NULL) AS {name}"
        for name in ("ts_ms", "url_path", "user_agent")
    )
    # Grouping sets count by path and by agent in one pass, so requests are scored once and no lists are collected per IP.
    counts_df = (
        scored_df.filter("ip IS NOT NULL")
        .selectExpr("ip", "malicious", *flagged_exprs)
        .groupingSets(
            [["ip", "url_path"], ["ip", "user_agent"]], "ip", "url_path", "user_agent"
        )
        .agg(
            grouping("url_path").alias("per_agent"),
            count("*").alias("requests"),
            count_if(col("malicious") == 1).alias("flagged"),
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
        )
    )
    return (
        counts_df.groupBy("ip")
        .agg(
            expr("sum(requests * per_agent) AS requests"),
            expr("sum(flagged * per_agent) AS flagged"),
            expr("sum(flagged) / sum(requests) AS flagged_share"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            count("url_path").alias("flagged_paths"),
            expr(
                "min_by(user_agent, struct(user_agent IS NULL, -flagged, user_agent)) AS top_agent"
            ),
        )
        .filter("flagged > 0")
    )


def prefix_code_collisions(
    access: DataFrame,
    source_columns: Sequence[str] = ("http_method", "user_agent"),
    widths: Sequence[int] = (3, 4),
) -> DataFrame:
    """Find prefix codes shared by multiple strings, which makes those strings indistinguishable to a model."""
    values_df = access.unpivot(
        [], list(source_columns), "source_column", "text"
    ).filter("text IS NOT NULL")
    code_structs = [
        struct(
            lit(width).alias("code_width"),
            prefix_code(col("text"), width).alias("prefix_code"),
        )
        for width in widths
    ]
    return (
        values_df.groupBy("source_column", "text")
        .agg(count("*").alias("uses"))
        .select("*", inline(array(*code_structs)))
        .groupBy("source_column", "code_width", "prefix_code")
        .agg(
            count("*").alias("texts"),
            F.sum("uses").alias("requests"),
            expr("min_by(text, struct(-uses, text)) AS top_text"),
        )
        .filter("texts > 1")
    )


def feature_drift(
    train_df: DataFrame,
    live_df: DataFrame,
    features: Sequence[str] = ("http_code", "method_code", "agent_code"),
) -> DataFrame:
    """Compute each feature value's share in both datasets, and each feature's ``drift`` (total variation distance)."""
    values_df = union_by_name(
        unpivot_features(train_df, features).withColumn("is_live", lit(False)),
        unpivot_features(live_df, features).withColumn("is_live", lit(True)),
    )
    counts_df = (
        values_df.filter("feature_value IS NOT NULL")
        .groupBy("feature", "feature_value")
        .agg(expr("count_if(NOT is_live) AS train"), expr("count_if(is_live) AS live"))
    )
    # Both broadcast DataFrames have only one row per feature.
    totals_df = counts_df.groupBy("feature").agg(
        F.sum("train").alias("all_train"), F.sum("live").alias("all_live")
    )
    shares_df = counts_df.join(broadcast(totals_df), "feature").selectExpr(
        "feature",
        "feature_value",
        "train / greatest(all_train, 1) AS train_share",
        "live / greatest(all_live, 1) AS live_share",
    )
    drift_df = shares_df.groupBy("feature").agg(
        expr("sum(abs(train_share - live_share)) / 2 AS drift")
    )
    return shares_df.join(broadcast(drift_df), "feature")

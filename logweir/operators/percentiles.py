"""Exact latency percentiles per group, without collecting a group or materializing all pairs of a high-fanout ID."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from logweir.functions.times import MINUTE_MS, period_index
from logweir.operators.frames import with_running_aggregates, union_by_name
from logweir.operators.latency import union_logs, filter_joinable_events
from logweir.operators.skew import HOT_SHARE, salted_join
from logweir.sources.versions import save_table
from logweir.storage import Folder, temporary_workspace, create_workspace

PERCENTS = (50, 95, 99)

# An ID is high-fanout if it has more events than this in both logs. Up to this limit, a direct join is cheaper.
MAX_EVENTS_PER_ID = 250

# Each refinement pass over high-fanout IDs divides the time bucket width by this factor.
_REFINEMENT_FACTOR = 16

# Bucketing shifts both a pair's latency and the percentile by less than one bucket, so a pair more than
# this many buckets from the percentile is guaranteed to be below or above it.
_BAND = 2


def latency_percentiles(
    access: DataFrame,
    client: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int] = PERCENTS,
    max_events_per_id: int = MAX_EVENTS_PER_ID,
) -> DataFrame:
    """Compute ``pairs`` and ``p<percent>_ms`` for each group of requests with at least one matched pair.

    Each percentile is the observed latency at rank ``percent * pairs / 100``, rounded up, and is read from a
    latency histogram. If high-fanout IDs would make the histogram too large, only the range around each
    percentile is built, at progressively finer resolution. The grouping keys must not be null.
    """
    keys, spark = list(keys), access.sparkSession
    access_events = filter_joinable_events(access).select(*keys, "request_id", "ts_ms")
    client_events = filter_joinable_events(client).select("request_id", "ts_ms")
    with temporary_workspace(spark, "percentiles") as temp_dir:
        frequent_ids = save_table(
            _find_frequent_ids(access_events, client_events, max_events_per_id),
            temp_dir / "frequent",
        )
        high_fanout_ids = frequent_ids.filter(
            least("requests", "answers") > max_events_per_id
        ).select("request_id")
        hot_ids = _select_ids_to_salt(
            frequent_ids.filter(least("requests", "answers") <= max_events_per_id)
        )
        if high_fanout_ids.isEmpty():
            return _percentiles_from_histogram(
                _build_latency_histogram(access_events, client_events, keys, *hot_ids),
                keys,
                percents,
            )

        def save_high_fanout_counts(events: DataFrame, name: str) -> DataFrame:
            timestamp_counts = events.groupBy(*events.columns).agg(
                count("*").alias(name)
            )
            return save_table(
                timestamp_counts.join(high_fanout_ids, "request_id", "left_semi"),
                temp_dir / name,
            )

        low_fanout_events = (
            events.join(high_fanout_ids, "request_id", "left_anti")
            for events in (access_events, client_events)
        )
        histogram = save_table(
            _build_latency_histogram(*low_fanout_events, keys, *hot_ids),
            temp_dir / "histogram",
        )
        event_counts = save_high_fanout_counts(
            access_events, "requests"
        ), save_high_fanout_counts(client_events, "answers")
        percentiles = _refine_percentiles(
            histogram, *event_counts, keys, percents, temp_dir / "targets"
        )
        return save_table(percentiles, create_workspace(spark, "percentiles"))


def _find_frequent_ids(
    access_events: DataFrame, client_events: DataFrame, threshold: int
) -> DataFrame:
    """Return IDs with over ``threshold`` events in either log, with their ``requests`` and ``answers`` counts."""
    count_exprs = count_if("is_request").alias("requests"), count_if(
        ~col("is_request")
    ).alias("answers")
    id_counts = (
        union_logs(access_events, client_events).groupBy("request_id").agg(*count_exprs)
    )
    return id_counts.filter(greatest("requests", "answers") > threshold)


def _select_ids_to_salt(frequent_ids: DataFrame) -> tuple[list[str], list[str]]:
    """Return the IDs to salt in each log. Any omitted ID accounts for less than ``HOT_SHARE`` of the events."""
    top_ids = frequent_ids.orderBy(
        greatest("requests", "answers").desc(), "request_id"
    ).take(round(1 / HOT_SHARE))
    return (
        [row.request_id for row in top_ids if row.requests > row.answers],
        [row.request_id for row in top_ids if row.requests < row.answers],
    )


def _build_latency_histogram(
    access_events: DataFrame,
    client_events: DataFrame,
    keys: list[str],
    hot_access: Sequence[str],
    hot_client: Sequence[str],
) -> DataFrame:
    return (
        salted_join(
            access_events,
            client_events.withColumnRenamed("ts_ms", "answer_ms"),
            "request_id",
            hot_access,
            hot_client,
        )
        .groupBy(*keys, F.expr("answer_ms - ts_ms AS latency_ms"))
        .agg(count("*").alias("weight"))
    )


def _percentiles_from_histogram(
    histogram: DataFrame, keys: list[str], percents: Sequence[int]
) -> DataFrame:
    cumulative = with_running_aggregates(
        histogram, keys, col("latency_ms"), MINUTE_MS, faster=("sum", "weight")
    )
    percentile_exprs = [
        F.min(
            when(
                _reaches_percentile(
                    "coalesce(faster, 0) + weight", percent, "faster_overall"
                ),
                col("latency_ms"),
            )
        )
        for percent in percents
    ]
    return cumulative.groupBy(*keys).agg(
        F.sum("weight").alias("pairs"), *_alias_percentiles(percentile_exprs, percents)
    )


def _refine_percentiles(
    histogram: DataFrame,
    access_counts: DataFrame,
    client_counts: DataFrame,
    keys: list[str],
    percents: Sequence[int],
    temp_dir: Folder,
) -> DataFrame:
    """Find each percentile across the low-fanout ``histogram`` and high-fanout counts by iterative refinement.

    A *target* tracks one percentile of one group: ``centre`` is its estimated latency in buckets, and
    ``faster`` is the number of pairs known to fall below the search band around that estimate.
    """
    time_span = union_by_name(access_counts, client_counts).select(
        F.expr("max(ts_ms) - min(ts_ms) AS latency_ms")
    )
    max_latency_ms = (
        union_by_name(histogram, time_span).agg(F.max(F.abs("latency_ms"))).first()[0]
    )
    bucket_ms = _REFINEMENT_FACTOR
    while bucket_ms <= max_latency_ms:
        bucket_ms *= _REFINEMENT_FACTOR

    groups = union_by_name(histogram, access_counts).select(*keys).distinct()
    targets = groups.withColumn("percent", explode(lit(list(percents))))
    targets = targets.selectExpr(
        "*", "bigint(NULL) AS pairs", "0L AS centre", "0L AS faster"
    )
    while bucket_ms > 1:
        bucket_ms //= _REFINEMENT_FACTOR
        targets = save_table(
            _locate_targets(
                _build_band_histograms(
                    targets, histogram, access_counts, client_counts, keys, bucket_ms
                ),
                keys,
            ),
            temp_dir,
        )
    percentile_exprs = [
        F.max(when(col("percent") == percent, col("centre"))) for percent in percents
    ]
    return targets.groupBy(*keys, "pairs").agg(
        *_alias_percentiles(percentile_exprs, percents)
    )


def _build_band_histograms(
    targets: DataFrame,
    histogram: DataFrame,
    access_counts: DataFrame,
    client_counts: DataFrame,
    keys: list[str],
    bucket_ms: int,
) -> DataFrame:
    """Count the pairs (``weight``) in each target's band by finer latency bucket (``steps``) of width ``bucket_ms``.

    Regardless of an ID's fanout, each access bucket joins at most ``(2 * _BAND + 1) * _REFINEMENT_FACTOR`` client buckets.
    """
    fine_bucket, coarse_bucket = (
        period_index(col("ts_ms"), width_ms)
        for width_ms in (bucket_ms, bucket_ms * _REFINEMENT_FACTOR)
    )
    access_buckets = access_counts.groupBy(
        *keys, "request_id", fine_bucket.alias("asked"), coarse_bucket.alias("from")
    ).sum("requests")
    client_buckets = client_counts.groupBy(
        "request_id", fine_bucket.alias("answered"), coarse_bucket.alias("to")
    ).sum("answers")
    bands = targets.withColumn(
        "coarse", explode(sequence(col("centre") - _BAND, col("centre") + _BAND))
    )
    high_fanout_weights = (
        access_buckets.join(bands, keys)
        .withColumn("to", col("from") + col("coarse"))
        # The join fans out, so prevent AQE from coalescing its small inputs into too few partitions.
        .repartition(
            int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "request_id",
            "to",
        )
        .join(client_buckets, ["request_id", "to"])
        .withColumns(
            {
                "steps": F.expr("answered - asked"),
                "weight": col("sum(requests)") * col("sum(answers)"),
            }
        )
    )
    latency = col("latency_ms")
    bucket_columns = {
        "steps": period_index(latency, bucket_ms),
        "coarse": period_index(latency, bucket_ms * _REFINEMENT_FACTOR),
    }
    low_fanout_weights = histogram.withColumns(bucket_columns).join(
        bands, [*keys, "coarse"]
    )
    return (
        union_by_name(high_fanout_weights, low_fanout_weights)
        .groupBy(*targets.columns, "steps")
        .agg(F.sum("weight").alias("weight"))
    )


def _locate_targets(band_histograms: DataFrame, keys: list[str]) -> DataFrame:
    """Refine each target from its band histogram. On the first pass, each band covers all of its group's pairs."""
    target_window = Window.partitionBy(*keys, "percent")
    totals = {
        "pairs": coalesce("pairs", F.sum("weight").over(target_window)),
        "up_to": col("faster") + F.sum("weight").over(target_window.orderBy("steps")),
    }
    return (
        band_histograms.withColumns(totals)
        .withColumn(
            "centre",
            F.min(
                when(_reaches_percentile("up_to", "percent", "pairs"), col("steps"))
            ).over(target_window),
        )
        .groupBy(*keys, "percent", "pairs", "centre")
        .agg(
            F.expr(
                f"min(faster) + sum(IF(steps < centre - {_BAND}, weight, 0)) AS faster"
            )
        )
    )


def _reaches_percentile(
    cumulative_count: str, percent: int | str, total_count: str
) -> Column:
    return F.expr(
        f"CAST({cumulative_count} AS decimal(19)) * 100 >= CAST({total_count} AS decimal(19)) * {percent}"
    )


def _alias_percentiles(
    percentile_exprs: list[Column], percents: Sequence[int]
) -> list[Column]:
    return [
        expr.alias(f"p{percent}_ms")
        for expr, percent in zip(percentile_exprs, percents, strict=True)
    ]

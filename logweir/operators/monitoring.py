"""Reports on the health of the site and of the log pipeline itself."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from logweir.detection.scoring import score_requests
from logweir.detection.tree import Tree
from logweir.functions.times import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    SHIPPING_TIME,
    WINDOW_MS,
    parse_log_time_millis,
    period_index,
    period_start,
    window_end,
)
from logweir.operators.frames import (
    evaluate_once,
    with_running_aggregates,
    union_by_name,
)
from logweir.operators.latency import (
    latency_totals,
    join_summaries,
    mean_latency,
    filter_joinable_events,
    summarise_times,
)
from logweir.operators.parsing import with_line_time
from logweir.operators.popularity import with_section
from logweir.operators.skew import find_hot_keys, join_lookup_table
from logweir.session import materialize_result, create_small_dataframe
from logweir.sources.versions import save_table
from logweir.storage import temporary_workspace
from logweir.streaming.event_time import WATERMARK_DELAY_MS

CANDIDATE_DELAYS_S = (0, 5, 15, 30, 60, 300, 1800)


def section_health(access: DataFrame, client: DataFrame, tree: Tree) -> DataFrame:
    """Compute request counts, flagged request counts and latency per site section and hour."""
    scored = with_section(score_requests(access.filter("ts_ms IS NOT NULL"), tree))
    scored = scored.withColumn("hour_start_ms", period_start(col("ts_ms"), HOUR_MS))
    keys = ["site_section", "hour_start_ms"]
    requests = summarise_times(
        scored, ["request_id", *keys], count_if(col("malicious") == 1).alias("flagged")
    )
    responses = summarise_times(filter_joinable_events(client), ["request_id"])
    return (
        join_summaries(requests, responses, "left", find_hot_keys(access, "request_id"))
        .groupBy(*keys)
        .agg(
            F.sum("events").alias("requests"),
            F.sum("flagged").alias("flagged"),
            *latency_totals(),
        )
        .select(*keys, "requests", "flagged", "pairs", mean_latency(), "max_ms")
    )


def section_error_rates(access: DataFrame) -> DataFrame:
    """Roll up requests, errors and bytes at three grains: section and ``method``, ``section``, and ``all``."""
    # A rollup of empty input returns no rows, so add a zero-weight row to guarantee a grand total.
    placeholder = create_small_dataframe(access.sparkSession, [(0,)], "weight int")
    totals = (
        union_by_name(with_section(access).withColumn("weight", lit(1)), placeholder)
        .rollup("site_section", "http_method")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'method' WHEN 1 THEN 'section' ELSE 'all' END AS grain"
            ),
            F.sum("weight").alias("requests"),
            count_if(col("http_code").between(400, 499)).alias("client_errors"),
            count_if(col("http_code").between(500, 599)).alias("server_errors"),
            F.sum("body_bytes").alias("total_bytes"),
        )
    )
    return totals.filter("requests > 0 OR grain = 'all'").selectExpr(
        "grain",
        "site_section",
        "http_method",
        "requests",
        "client_errors",
        "server_errors",
        "try_divide(client_errors + server_errors, requests) AS error_share",
        "coalesce(total_bytes, 0) AS total_bytes",
    )


def shipping_lag_by_host(envelopes: DataFrame, zone: str = "UTC") -> DataFrame:
    """Compute the shipping lag of well-formed lines per host, and count those over the default watermark delay."""
    shipping_time = parse_log_time_millis(col("shipped_at"), SHIPPING_TIME)
    shipped = evaluate_once(
        envelopes.filter("host_name IS NOT NULL"), "shipped_ms", shipping_time
    )
    return (
        with_line_time(shipped.select("host_name", "shipped_ms", "message"), zone=zone)
        .selectExpr("host_name", "shipped_ms - ts_ms AS lag_ms")
        .filter("lag_ms IS NOT NULL")
        .groupBy("host_name")
        .agg(
            count("*").alias("envelopes"),
            avg("lag_ms").alias("avg_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
            count_if(col("lag_ms") > WATERMARK_DELAY_MS).alias("over_30s"),
        )
    )


def find_result_outages(
    results: Mapping[str, DataFrame], size_ms: int = WINDOW_MS
) -> DataFrame:
    """Find ranges of missing windows between the first and last window of each result table."""
    labeled = (
        df.select(lit(name).alias("result_name"), "window_end_ms")
        for name, df in results.items()
    )
    window_ends = union_by_name(*labeled).distinct()
    with_previous = with_running_aggregates(
        window_ends,
        ["result_name"],
        col("window_end_ms"),
        DAY_MS,
        previous_ms=("max", "window_end_ms"),
    )
    return with_previous.filter(f"window_end_ms - previous_ms > {size_ms}").selectExpr(
        "result_name",
        f"previous_ms + {size_ms} AS first_missing_ms",
        f"window_end_ms - {size_ms} AS last_missing_ms",
        f"(window_end_ms - previous_ms) div {size_ms} - 1 AS missing_windows",
    )


def detect_malicious_spikes(
    malicious: DataFrame,
    baseline_ms: int = HOUR_MS,
    min_windows: int = 30,
    z_threshold: int = 3,
) -> DataFrame:
    """Find windows whose ``flagged`` count is over ``z_threshold`` standard deviations above the trailing mean."""
    end_ms = col("window_end_ms")
    # Partition by day, replicating the earlier rows that each day's first baselines need.
    days = sequence(
        period_index(end_ms, DAY_MS), period_index(end_ms + baseline_ms, DAY_MS)
    )
    counts = malicious.filter("flagged IS NOT NULL").select(
        end_ms, "flagged", explode(days).alias("day")
    )
    day_window = Window.partitionBy("day").orderBy(end_ms)

    def baseline_sum(value: Column) -> Column:
        preceding, expired = (
            day_window.rangeBetween(Window.unboundedPreceding, -ms - 1)
            for ms in (0, baseline_ms)
        )
        return F.sum(value).over(preceding) - coalesce(
            F.sum(value).over(expired), lit(0)
        )

    flagged = col("flagged").cast("decimal(19)")
    sums = {
        "n": baseline_sum(lit(1)),
        "total": baseline_sum(flagged),
        "squares": baseline_sum(flagged * flagged),
    }
    # Scale by the window count so the comparison uses exact integer arithmetic.
    scaled = {
        "excess": expr("n * flagged - total"),
        "spread": expr("n * squares - total * total"),
    }
    return (
        counts.withColumns(sums)
        .filter(
            (col("day") == period_index(end_ms, DAY_MS)) & (col("n") >= min_windows)
        )
        .withColumns(scaled)
        .filter(f"excess > 0 AND excess * excess > {z_threshold**2} * spread")
        .selectExpr(
            "window_end_ms",
            "flagged",
            "n AS baseline_windows",
            "double(total) / n AS baseline_mean",
            "sqrt(spread) / n AS baseline_sd",
        )
    )


def watermark_losses(
    events: DataFrame,
    delays_s: Sequence[int] = CANDIDATE_DELAYS_S,
    size_ms: int = WINDOW_MS,
) -> DataFrame:
    """Count dropped late events and affected windows per delay, assuming the watermark advances with every event.

    An event is dropped if it arrives after the first event timestamped at or past its window's end plus the delay.
    These close times form a small lookup table keyed by event time, so the events themselves are never sorted.
    """
    arrivals = events.filter("ts_ms IS NOT NULL").select("ts_ms", "arrived_at")
    windowed = arrivals.withColumn("window_end_ms", window_end(col("ts_ms"), size_ms))
    with temporary_workspace(events.sparkSession, "closing-times") as workspace:
        close_times = save_table(
            _window_close_times(arrivals, delays_s, size_ms), workspace
        )
        return materialize_result(
            _aggregate_losses(
                join_lookup_table(
                    windowed, close_times, "window_end_ms", close_times.count()
                ),
                delays_s,
            )
        )


def _aggregate_losses(
    with_close_times: DataFrame, delays_s: Sequence[int]
) -> DataFrame:
    late_counts = [count_if(col("arrived_at") > col(str(delay))) for delay in delays_s]
    per_window = with_close_times.groupBy("window_end_ms").agg(
        count("*").alias("events"), array(*late_counts).alias("late")
    )
    metric_exprs = [f"""struct(
            {delay} AS delay_seconds,
            coalesce(sum(late[{i}]), 0) AS lost_rows,
            sum(late[{i}]) / sum(events) AS lost_share,
            count_if(late[{i}] > 0) AS windows_hit
        )""" for i, delay in enumerate(delays_s)]
    return per_window.selectExpr(f"inline(array({', '.join(metric_exprs)}))")


def _window_close_times(
    arrivals: DataFrame, delays_s: Sequence[int], size_ms: int
) -> DataFrame:
    """Return the arrival time of the first event that closes each window, with one column per delay."""
    bucket_ms = math.gcd(size_ms, *(delay * SECOND_MS for delay in delays_s))
    buckets = arrivals.groupBy(
        period_start(col("ts_ms"), bucket_ms).alias("at_ms")
    ).agg(F.min("arrived_at").alias("seen"))
    end_ms = window_end(col("at_ms"), size_ms)
    # Each time bucket emits its start with its earliest arrival, plus the event times at which its window would close.
    boundaries = array("at_ms", *(end_ms + delay * SECOND_MS for delay in delays_s))
    timeline = (
        buckets.select("seen", posexplode(boundaries).alias("position", "instant_ms"))
        .groupBy("instant_ms")
        .agg(F.min(when(col("position") == 0, col("seen"))).alias("seen"))
    )
    first_arrivals = with_running_aggregates(
        timeline, [], -col("instant_ms"), DAY_MS, seen_later=("min", "seen")
    )
    return (
        first_arrivals.withColumn("delay", explode(lit(list(delays_s))))
        .withColumn(
            "window_end_ms", col("instant_ms") - col("delay").cast("bigint") * SECOND_MS
        )
        .filter(col("window_end_ms") == period_start(col("window_end_ms"), size_ms))
        .groupBy("window_end_ms")
        .pivot("delay", list(delays_s))
        .agg(F.min(least("seen", "seen_later")))
    )

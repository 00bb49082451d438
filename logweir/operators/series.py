"""Convert result tables to chart time series with columns ``series``, ``x`` (epoch seconds) and ``y``."""

from collections.abc import Iterable, Mapping
from numbers import Integral

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    timestamp_millis,
    to_json,
    when,
)

from logweir.functions.times import (
    VALID_EPOCH_RANGE_MS,
    SECOND_MS,
    WINDOW_MS,
    period_start,
    utc_date,
)
from logweir.operators.frames import union_by_name, top_per_group
from logweir.session import create_small_dataframe

LATENCY_SERIES = {"min": "min_ms", "max": "max_ms", "avg": "avg_ms"}
MALICIOUS_SERIES = {"malicious": "requests"}

# Series that are always included in their chart, even when they have no points.
_FIXED_SERIES = [
    *(("latency", name) for name in LATENCY_SERIES),
    *(("malicious", name) for name in MALICIOUS_SERIES),
]


def filter_time_range(
    results: DataFrame, start_ms: int, end_ms: int, date_column: str | None = None
) -> DataFrame:
    """Return rows whose window ends between ``start_ms`` and ``end_ms``, inclusive.

    The filter uses the stored column, ``window_end`` or ``window_end_ms``, to allow predicate pushdown.
    Pass ``date_column`` to also enable partition pruning on a table partitioned by window date.
    """
    for bound in (start_ms, end_ms):
        if isinstance(bound, bool) or not isinstance(bound, Integral):
            raise TypeError(
                f"a range is given in whole epoch milliseconds, not as {bound!r}"
            )
    bounds = [
        lit(min(max(int(bound), VALID_EPOCH_RANGE_MS[0]), VALID_EPOCH_RANGE_MS[1]))
        for bound in (start_ms, end_ms)
    ]
    if date_column:
        results = results.filter(col(date_column).between(*map(utc_date, bounds)))
    if "window_end" in results.columns:
        return results.filter(col("window_end").between(*map(timestamp_millis, bounds)))
    return results.filter(col("window_end_ms").between(*bounds))


def popular_series(results: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Return one series per site section, sorted by time. Gaps are not filled."""
    return _sort_by_time(
        _points_by_section(filter_time_range(results, start_ms, end_ms))
    )


def latency_series(results: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Return the ``min``, ``max`` and ``avg`` series, sorted by time. Points with null values are kept."""
    return _sort_by_time(
        _unpivot_series(filter_time_range(results, start_ms, end_ms), LATENCY_SERIES)
    )


def malicious_series(
    results: DataFrame, start_ms: int, end_ms: int, value: str = "requests"
) -> DataFrame:
    """Return the ``malicious`` series sorted by time, counting all scored ``requests`` or only ``flagged`` ones."""
    if value not in ("requests", "flagged"):
        raise ValueError(f"value must be 'requests' or 'flagged', not {value!r}")
    return _sort_by_time(
        _unpivot_series(
            filter_time_range(results, start_ms, end_ms), {"malicious": value}
        )
    )


def chart_points(
    popular: DataFrame,
    latency: DataFrame,
    malicious: DataFrame,
    malicious_columns: Mapping[str, str] = MALICIOUS_SERIES,
) -> DataFrame:
    """Union the three result tables into rows of ``chart``, ``series``, ``window_end_ms``, ``x`` and ``y``."""
    charts = {
        "popular": _points_by_section(popular),
        "latency": _unpivot_series(latency, LATENCY_SERIES),
        "malicious": _unpivot_series(malicious, malicious_columns),
    }
    return union_by_name(
        *(
            points.select(lit(name).alias("chart"), "*")
            for name, points in charts.items()
        )
    )


def build_dashboard_response(
    popular: DataFrame,
    latency: DataFrame,
    malicious: DataFrame,
    ranges: Mapping[str, tuple[int, int]],
) -> DataFrame:
    """Return one row per named range, chart and series, with its ``points`` sorted by time.

    The latency and malicious series are included even if they have no data in a range.
    """
    range_dfs = []
    for name, (start_ms, end_ms) in ranges.items():
        filtered_tables = [
            filter_time_range(results, start_ms, end_ms)
            for results in (popular, latency, malicious)
        ]
        point = struct("x", "y").alias("point")
        range_dfs.append(
            chart_points(*filtered_tables).select(
                lit(name).alias("range_name"), "chart", "series", point
            )
        )
    placeholders = create_small_dataframe(
        popular.sparkSession,
        [(name, *series) for name in ranges for series in _FIXED_SERIES],
        "range_name string, chart string, series string",
    )
    points = sort_array(collect_list("point")).alias("points")
    return (
        union_by_name(*range_dfs, placeholders)
        .groupBy("range_name", "chart", "series")
        .agg(points)
    )


def build_chart_payloads(
    popular: DataFrame,
    latency: DataFrame,
    malicious: DataFrame,
    ranges: Iterable[tuple[int, int]] = (),
    period_ms: int | None = None,
) -> DataFrame:
    """Build the dashboard's JSON payload, ``{series: [{x, y}]}``, in an ``answer`` column per ``chart`` and range.

    Covers the given ranges and, if ``period_ms`` is set, every period in which any table has a row. Each range
    gets a payload for all three charts, even empty ones. Null and non-finite values are serialized as null.
    """
    tables = (popular, latency, malicious)
    unique_ranges = list(dict.fromkeys(ranges))
    range_dfs = [
        chart_points(
            *(filter_time_range(results, start_ms, end_ms) for results in tables)
        ).selectExpr(
            "*", f"bigint({start_ms}) AS start_ms", f"bigint({end_ms}) AS end_ms"
        )
        for start_ms, end_ms in unique_ranges
    ]
    requested_ranges = create_small_dataframe(
        popular.sparkSession, unique_ranges, "start_ms bigint, end_ms bigint"
    )
    if period_ms is not None:
        start = period_start(col("window_end_ms"), period_ms)
        range_dfs.append(
            chart_points(*tables).withColumns(
                {"start_ms": start, "end_ms": start + period_ms - 1}
            )
        )
        requested_ranges = requested_ranges.union(
            range_dfs[-1].select(*requested_ranges.columns)
        ).distinct()
    if not range_dfs:
        raise ValueError("give at least one range, or a period")

    keys = ["chart", "start_ms", "end_ms"]
    fixed_series = (
        struct(lit(chart).alias("chart"), lit(name).alias("series"))
        for chart, name in _FIXED_SERIES
    )
    placeholders = union_by_name(
        requested_ranges.select("*", inline(array(*fixed_series))),
        requested_ranges.withColumn("chart", lit("popular")),
    )
    point = struct("x", when(F.abs("y") < float("inf"), col("y")).alias("y"))
    points_df = union_by_name(
        union_by_name(*range_dfs).select(*keys, "series", point.alias("point")),
        placeholders,
    )
    map_entry = when(col("series").isNotNull(), struct("series", "points"))
    return (
        points_df.groupBy(*keys, "series")
        .agg(sort_array(collect_list("point")).alias("points"))
        .groupBy(*keys)
        .agg(map_from_entries(sort_array(collect_list(map_entry))).alias("answer"))
        .withColumn("answer", to_json("answer", {"ignoreNullFields": "false"}))
    )


def filled_top_series(
    popular: DataFrame,
    start_ms: int,
    end_ms: int,
    sections: int = 5,
    size_ms: int = WINDOW_MS,
) -> DataFrame:
    """Return the range's top sections with their rank (``place``) and ``hits`` per window, filling gaps with 0."""
    stored = filter_time_range(popular, start_ms, end_ms).select(
        "site_section", "window_end_ms", "hits"
    )
    hits = coalesce("hits", lit(0))
    totals = stored.groupBy("site_section").agg(F.sum(hits).alias("total"))
    sort_order = [desc("total"), asc("site_section")]
    top_sections = top_per_group(
        totals.orderBy(*sort_order).limit(sections), [], sort_order, sections
    )
    window_ends = popular.sparkSession.range(
        start_ms + -start_ms % size_ms, end_ms + 1, size_ms
    )
    grid = window_ends.selectExpr(
        "id AS window_end_ms", f"explode(sequence(1, {sections})) AS place"
    )
    counts = stored.join(broadcast(top_sections), "site_section").select(
        "place", "window_end_ms", "hits"
    )
    return (
        grid.join(broadcast(top_sections), "place")
        .join(counts, ["place", "window_end_ms"], "left")
        .select("site_section", "window_end_ms", "place", hits.alias("hits"))
    )


def _points_by_section(popular: DataFrame) -> DataFrame:
    return _with_x(
        popular.selectExpr(
            "site_section AS series", "window_end_ms", "double(hits) AS y"
        )
    )


def _unpivot_series(results: DataFrame, series_columns: Mapping[str, str]) -> DataFrame:
    values = [
        col(column).cast("double").alias(name)
        for name, column in series_columns.items()
    ]
    return _with_x(results.unpivot("window_end_ms", values, "series", "y"))


def _with_x(points: DataFrame) -> DataFrame:
    return points.select(
        "series", "window_end_ms", (col("window_end_ms") / SECOND_MS).alias("x"), "y"
    )


def _sort_by_time(points: DataFrame) -> DataFrame:
    return points.select("series", "x", "y").orderBy("series", "x")

"""Reports on latency and on join coverage between the access and client logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from logweir.functions import times
from logweir.operators import bounded_latency, latency, percentiles
from logweir.operators.popularity import with_section
from logweir.plans import sql
from logweir.sources.tables import DatasetReader

PROJECT_JOIN_SIDE_SQL = """
    SELECT request_id, ts_ms AS timestamp_server FROM access_events
    WHERE request_id IS NOT NULL AND ts_ms IS NOT NULL"""


def project_join_side(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the join key and timestamp from the access log, dropping rows where either is null."""
    return latency.project_join_side(
        DatasetReader(spark, sf_dir).read("access_events"), "server"
    )


LATENCY_MILLIS_SQL = f"""
    SELECT request_id, min(answer.ts_ms) - min(ts_ms) AS latency_ms FROM {sql.pairs()} GROUP BY ALL"""


def latency_millis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the time from first request to first response for each request ID, including retries."""
    events = latency.filter_joinable_events(
        latency.union_logs(*_read_logs(spark, sf_dir))
    )
    request_ms, response_ms = (
        F.min(when(col("is_request") == side, col("ts_ms"))) for side in (True, False)
    )
    return (
        events.groupBy("request_id")
        .agg(times.latency_millis(request_ms, response_ms).alias("latency_ms"))
        .dropna()
    )


LATENCY_STATS_SQL = f"SELECT * FROM {sql.latency()}"


def latency_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute minimum, maximum and mean latency per window."""
    return latency.latency_stats(*_read_logs(spark, sf_dir))


LATENCY_STATS_BY_START_SQL = f"""
    SELECT {sql.WINDOW_END} - 15000 AS window_start_ms, floor(ts_ms / 86400000)::INT AS epoch_day,
        min(-latency_ms) AS min_ms, max(-latency_ms) AS max_ms, (sum(-latency_ms) // count(*))::BIGINT AS avg_ms
    FROM {sql.pairs()} GROUP BY ALL"""


def latency_stats_by_start(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate server time minus client time by window start, truncating the mean to an integer."""
    return latency.latency_stats_by_start(*_read_logs(spark, sf_dir))


MATCH_COVERAGE_SQL = f"""
    WITH events AS (
        SELECT request_id, ts_ms, true AS is_request FROM access_events
        UNION ALL SELECT request_id, ts_ms, false FROM client_events),
    judged AS (SELECT *, request_id IN (SELECT request_id FROM {sql.pairs()}) AS matched FROM events)
    SELECT {sql.WINDOW_END} AS window_end_ms,
        count(*) FILTER (is_request) AS access_rows, count(*) FILTER (is_request AND matched) AS access_matched,
        count(*) FILTER (NOT is_request) AS client_rows,
        count(*) FILTER (NOT is_request AND matched) AS client_matched
    FROM judged WHERE ts_ms IS NOT NULL GROUP BY ALL"""


def match_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each log's total and matched rows per window to show how much data the latency metrics cover."""
    return latency.match_coverage(*_read_logs(spark, sf_dir))


REPEATED_REQUEST_IDS_SQL = """
    SELECT request_id, count(server_ms) AS access_rows, count(client_ms) AS client_rows,
        access_rows * client_rows AS pairs, count(DISTINCT server_ms) AS access_times
    FROM (SELECT request_id, ts_ms AS server_ms FROM access_events
        UNION ALL BY NAME SELECT request_id, ts_ms AS client_ms FROM client_events)
    WHERE request_id IS NOT NULL GROUP BY request_id HAVING access_rows > 1 OR client_rows > 1"""


def repeated_request_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find request IDs that are duplicated in either log and so cause join fan-out."""
    return latency.repeated_request_ids(*_read_logs(spark, sf_dir))


def _percentiles_sql(group_expr: str) -> str:
    exprs = (
        f"list(latency_ms ORDER BY latency_ms)[({p} * pairs + 99) // 100] AS p{p}_ms"
        for p in (50, 95, 99)
    )
    return f"SELECT {group_expr}, count(*) AS pairs, {', '.join(exprs)} FROM {sql.pairs()} GROUP BY 1"


LATENCY_PERCENTILES_SQL = _percentiles_sql(
    f"{sql.period_start('ts_ms', 60000)} AS minute_start_ms"
)


def latency_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact p50, p95 and p99 latency per minute."""
    access, client = _read_logs(spark, sf_dir)
    access_with_minute = access.withColumn(
        "minute_start_ms", times.period_start(col("ts_ms"), times.MINUTE_MS)
    )
    return percentiles.latency_percentiles(
        access_with_minute, client, ["minute_start_ms"]
    )


APPROX_LATENCY_PERCENTILES_SQL = _percentiles_sql(f"{sql.section()} AS site_section")


def approx_latency_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute p50, p95 and p99 latency per site section over the whole log.

    An approximation would suffice, but Spark's quantile sketches need one input row per joined pair. A histogram
    with 1 ms buckets supports weights, is similar in size, and is exact.
    """
    access, client = _read_logs(spark, sf_dir)
    return percentiles.latency_percentiles(
        with_section(access), client, ["site_section"]
    )


SLOWEST_REQUESTS_SQL = f"""
    SELECT {sql.HOUR_START} AS hour_start_ms,
        row_number() OVER (
            PARTITION BY {sql.HOUR_START} ORDER BY latency_ms DESC, access_id, answer.client_event_id)::INT AS place,
        access_id, answer.client_event_id AS client_event_id, latency_ms, url_path, http_code
    FROM {sql.pairs()} QUALIFY place <= 20"""


def slowest_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 slowest request-response pairs per hour to help explain spikes in the latency chart."""
    return latency.slowest_requests(*_read_logs(spark, sf_dir))


LATENCY_INCIDENTS_SQL = f"""
    WITH slow AS (
        SELECT {sql.WINDOW_END} AS end_ms, count(*) AS n, sum(latency_ms) AS total, max(latency_ms) AS worst
        FROM {sql.pairs()} WHERE abs(latency_ms) <= 60000 GROUP BY ALL HAVING avg(latency_ms) > 200)
    SELECT min(end_ms) - 15000 AS start_ms, max(end_ms) AS end_ms, sum(n)::BIGINT AS pairs,
        sum(total) / sum(n) AS avg_ms, max(worst) AS max_ms
    FROM (SELECT *, end_ms - 15000 * row_number() OVER (ORDER BY end_ms) AS incident FROM slow)
    GROUP BY incident"""


def latency_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge consecutive high-latency windows into incidents with a start time, end time and pair count."""
    return bounded_latency.latency_incidents(*_read_logs(spark, sf_dir))


LATENCY_BY_LOAD_SQL = f"""
    WITH loads AS (
        SELECT {sql.WINDOW_END} AS end_ms, count(*) AS load FROM access_events WHERE ts_ms IS NOT NULL GROUP BY ALL),
    latencies AS (
        SELECT {sql.WINDOW_END} AS end_ms, count(*) AS n, sum(latency_ms) AS total
        FROM {sql.pairs()} WHERE abs(latency_ms) <= 60000 GROUP BY ALL)
    SELECT (2 ** floor(log2(load)))::BIGINT AS load_floor, count(*) AS window_count, sum(load)::BIGINT AS requests,
        coalesce(sum(n), 0)::BIGINT AS pairs, sum(total) / sum(n) AS avg_ms
    FROM loads LEFT JOIN latencies USING (end_ms) GROUP BY ALL"""


def latency_by_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bucket windows by request count and compute the mean latency per bucket."""
    return bounded_latency.latency_by_load(*_read_logs(spark, sf_dir))


def _read_logs(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    reader = DatasetReader(spark, sf_dir)
    return reader.read("access_events"), reader.read("client_events")

"""Reports on the health of the site and of the log pipeline."""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import monitoring
from logweir.plans import sql
from logweir.sources.results import ResultTables
from logweir.sources.tables import DatasetReader

SECTION_HEALTH_SQL = f"""
    WITH counts AS (
        SELECT {sql.section()} AS site_section, {sql.HOUR_START} AS hour_start_ms, count(*) AS requests,
            count(*) FILTER (flag = 1) AS flagged
        FROM {sql.scored()} WHERE ts_ms IS NOT NULL GROUP BY ALL),
    latencies AS (
        SELECT {sql.section()} AS site_section, {sql.HOUR_START} AS hour_start_ms, count(*) AS pairs,
            avg(latency_ms) AS avg_ms, max(latency_ms) AS max_ms
        FROM {sql.pairs()} GROUP BY ALL)
    SELECT * REPLACE (coalesce(pairs, 0) AS pairs) FROM counts NATURAL LEFT JOIN latencies"""


def section_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report request counts, latency and flagged requests per site section and hour."""
    reader = DatasetReader(spark, sf_dir)
    return monitoring.section_health(
        reader.read("access_events"), reader.read("client_events"), reader.tree()
    )


SECTION_ERROR_RATES_SQL = f"""
    SELECT ['method', 'section', NULL, 'all'][grouping(site_section, http_method) + 1] AS grain, site_section,
        http_method, count(*) AS requests, count(*) FILTER (http_code BETWEEN 400 AND 499) AS client_errors,
        count(*) FILTER (http_code BETWEEN 500 AND 599) AS server_errors,
        (client_errors + server_errors) / requests AS error_share, coalesce(sum(body_bytes), 0)::BIGINT AS total_bytes
    FROM (SELECT *, {sql.section()} AS site_section FROM access_events)
    GROUP BY ROLLUP (site_section, http_method)"""


def section_error_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up request counts, error rates and bytes by site section and HTTP method, with subtotals."""
    return monitoring.section_error_rates(
        DatasetReader(spark, sf_dir).read("access_events")
    )


SHIPPING_LAG_BY_HOST_SQL = rf"""
    WITH lags AS (
        SELECT host_name, epoch_ms(try_strptime(shipped_at, '%Y-%m-%dT%H:%M:%S.%gZ')) - ts_ms AS lag_ms
        FROM (FROM {sql.access_by_layout("log_envelopes", "message")}
            UNION ALL BY NAME FROM {sql.client_by_layout("log_envelopes", "message")})
        WHERE ok AND regexp_full_match(shipped_at, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{3}}Z'))
    SELECT host_name, count(*) AS envelopes, avg(lag_ms) AS avg_lag_ms, max(lag_ms) AS max_lag_ms,
        count(*) FILTER (lag_ms > 30000) AS over_30s
    FROM lags WHERE host_name IS NOT NULL AND lag_ms IS NOT NULL GROUP BY ALL"""


def shipping_lag_by_host(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure log shipping lag per host."""
    return monitoring.shipping_lag_by_host(
        DatasetReader(spark, sf_dir).read("log_envelopes")
    )


RESULT_OUTAGES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS result_name, lag(window_end_ms) OVER (ORDER BY window_end_ms) + 15000 AS first_missing_ms,
        window_end_ms - 15000 AS last_missing_ms, (window_end_ms - first_missing_ms) // 15000 AS missing_windows
    FROM {sql.stored(name)} QUALIFY missing_windows > 0"""
    for name in ResultTables._fields
)


def result_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ranges of missing windows in each result table so that they can be backfilled."""
    return monitoring.find_result_outages(
        {
            name: DatasetReader(spark, sf_dir).results(name)
            for name in ResultTables._fields
        }
    )


MALICIOUS_SPIKES_SQL = f"""
    SELECT window_end_ms, flagged, count(*) OVER baseline AS baseline_windows,
        avg(flagged) OVER baseline AS baseline_mean, stddev_pop(flagged) OVER baseline AS baseline_sd
    FROM {sql.stored("malicious")} WHERE flagged IS NOT NULL
    WINDOW baseline AS (ORDER BY window_end_ms RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING)
    QUALIFY baseline_windows >= 30 AND flagged > baseline_mean + 3 * baseline_sd"""


def malicious_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect windows whose flagged count is more than three standard deviations above the preceding hour's mean."""
    return monitoring.detect_malicious_spikes(
        DatasetReader(spark, sf_dir).results("malicious")
    )


WATERMARK_DELAY_TUNING_SQL = f"""
    WITH horizons AS (
        SELECT {sql.WINDOW_END} AS end_ms, max(ts_ms) OVER (
            ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS horizon_ms
        FROM access_events WHERE ts_ms IS NOT NULL),
    trials AS (SELECT *, unnest({list(monitoring.CANDIDATE_DELAYS_S)}) AS delay_seconds FROM horizons)
    SELECT delay_seconds, count(*) FILTER (lost) AS lost_rows, lost_rows / count(*) AS lost_share,
        count(DISTINCT end_ms) FILTER (lost) AS windows_hit
    FROM (SELECT *, end_ms <= horizon_ms - 1000 * delay_seconds AS lost FROM trials) GROUP BY delay_seconds"""


def watermark_delay_tuning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the late requests that would be dropped at each candidate watermark delay."""
    return monitoring.watermark_losses(
        DatasetReader(spark, sf_dir).read("access_events")
    )

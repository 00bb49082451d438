"""Queries that restore, backfill, reconcile and roll up result tables. Stored tables are never modified in place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logweir.jobs import maintenance
from logweir.operators import popularity
from logweir.operators.frames import union_by_name
from logweir.plans import sql
from logweir.plans.settings import BACKFILL_RANGE
from logweir.sources import results
from logweir.sources.cassandra import FolderConnector, Login
from logweir.sources.replay import restore_dump_files
from logweir.sources.results import (
    LATENCY,
    MALICIOUS,
    POPULAR,
    ResultLayout,
    ResultTable,
    ResultTables,
)
from logweir.sources.tables import DatasetReader
from logweir.sources.versions import save_table
from logweir.storage import Folder, create_workspace

UPSERT_RESULTS_SQL = sql.upserted(
    sql.popular(), "popular", "site_section, window_end_ms"
)


def upsert_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert recomputed counts into the popularity table, leaving unmatched rows unchanged."""
    reader = DatasetReader(spark, sf_dir)
    table = _copy_result_table(reader, "popular", POPULAR)
    return results.upsert_results(
        popularity.popular_pages(reader.read("access_events")), table
    ).read()


def _date_sql(text: str) -> str:
    return rf"if(regexp_full_match({text}, '\d{{4}}-\d\d-\d\d'), try_cast({text} AS DATE), NULL)"


def _timestamp_sql(text: str) -> str:
    return rf"""if(regexp_full_match({text}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{{6}}[+-]\d{{4}}'),
        epoch_us(try_strptime({text}[:-6], '%Y-%m-%d %H:%M:%S.%f')) // 1000 - {sql.offset_ms(text)}, NULL)"""


def _latest_rows_sql(lines: str) -> str:
    return f"SELECT window_date, window_end_ms, last(requests ORDER BY line_id) AS requests FROM {lines} GROUP BY ALL"


_TABLE_LINES = f"""(
    SELECT line_id, {_date_sql("trim(cells[1], ' ')")} AS window_date,
        {_timestamp_sql("trim(cells[2], ' ')")} AS window_end_ms, {sql.integer("value")}::BIGINT AS requests
    FROM (SELECT *, split(line_text, '|') AS cells, trim(cells[3], ' ') AS value FROM result_dump)
    WHERE dump_format = 'table' AND len(cells) = 3 AND window_date IS NOT NULL AND window_end_ms IS NOT NULL
        AND (value = 'null' OR requests IS NOT NULL))"""
IMPORT_RESULT_DUMP_SQL = _latest_rows_sql(_TABLE_LINES)


def import_result_dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore a result table from pipe-delimited dumps."""
    workspace = create_workspace(spark, "import")
    table = ResultTable(workspace / "table", MALICIOUS)
    maintenance.import_result_dump(
        _prepare_dump_files(workspace, sf_dir, "table"),
        table,
        workspace / "output",
        numbered=True,
    )
    return table.read().drop("flagged")


_JSON_LINES = f"""(
    SELECT line_id, {_date_sql(sql.json_field("date", "string"))} AS window_date,
        coalesce({sql.json_field("timestamp", "bigint")}, {_timestamp_sql(sql.json_field("timestamp", "string"))})
            AS window_end_ms,
        {sql.json_field("value", "int")}::BIGINT AS requests
    FROM {sql.json_documents("(FROM result_dump WHERE dump_format = 'json')", "line_text")}
    WHERE window_date IS NOT NULL AND window_end_ms IS NOT NULL
        AND ({sql.json_field("value", "string")} IS NULL OR requests IS NOT NULL))"""
LOAD_RESULT_ROWS_SQL = sql.upserted(
    f"({_latest_rows_sql(_JSON_LINES)})", "malicious", "window_date, window_end_ms"
)


def load_result_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bulk-upsert JSON result rows into the malicious table."""
    workspace = create_workspace(spark, "load")
    table = _copy_result_table(DatasetReader(spark, sf_dir), "malicious", MALICIOUS)
    maintenance.load_result_rows(
        _prepare_dump_files(workspace, sf_dir, "json"),
        table,
        workspace / "output",
        numbered=True,
    )
    return table.read()


_DUMPED_ROWS = f"({_latest_rows_sql(f'({_TABLE_LINES} UNION ALL {_JSON_LINES})')})"

RESTORE_RESULT_STORE_SQL = f"""
    SELECT result_name, site_section, window_date, window_end_ms, hits, min_ms, max_ms, avg_ms, requests, flagged
    FROM (
        SELECT 'popular' AS result_name, * FROM {sql.stored("popular")}
        UNION ALL BY NAME SELECT 'latency' AS result_name, * FROM {sql.stored("latency")}
        UNION ALL BY NAME SELECT 'malicious' AS result_name, *
        FROM ({sql.upserted(_DUMPED_ROWS, "malicious", "window_date, window_end_ms")}))"""


def restore_result_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create tables in an empty external store (a file-backed fake) and restore saved results and dumps into them."""
    reader = DatasetReader(spark, sf_dir)
    workspace = create_workspace(spark, "restore")
    tables = ResultTables.behind(
        FolderConnector(workspace / "store", Login("stand-in"))
    )
    dump_dirs = [
        _prepare_dump_files(workspace / dump_format, sf_dir, dump_format)
        for dump_format in ("table", "json")
    ]
    maintenance.restore_results(
        tables,
        map(reader.results, tables._fields),
        *dump_dirs,
        workspace / "output",
        numbered=True,
    )
    result_dfs = (
        table.read().withColumn("result_name", lit(name))
        for name, table in tables._asdict().items()
    )
    keys = ["result_name", "site_section", "window_date", "window_end_ms"]
    return union_by_name(*result_dfs).select(
        *keys, "hits", "min_ms", "max_ms", "avg_ms", "requests", "flagged"
    )


def _backfilled_sql(recomputed: str, name: str) -> str:
    in_range = sql.within("window_end_ms", BACKFILL_RANGE)
    return f"FROM {recomputed} WHERE {in_range} UNION ALL BY NAME FROM {sql.stored(name)} WHERE NOT {in_range}"


BACKFILL_POPULAR_RANGE_SQL = _backfilled_sql(sql.popular(), "popular")


def backfill_popular_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill a time range of the popularity table from access events, removing stale rows in that range."""
    reader = DatasetReader(spark, sf_dir)
    table = _copy_result_table(reader, "popular", POPULAR)
    maintenance.backfill_popular(reader.read("access_events"), table, *BACKFILL_RANGE)
    return table.read()


BACKFILL_LATENCY_RANGE_SQL = _backfilled_sql(sql.latency(), "latency")


def backfill_latency_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill a time range of the latency table, including event pairs that the stream dropped as late."""
    reader = DatasetReader(spark, sf_dir)
    table = _copy_result_table(reader, "latency", LATENCY)
    access = reader.read("access_events")
    client = reader.read("client_events")
    maintenance.backfill_latency(access, client, table, *BACKFILL_RANGE)
    return table.read()


BACKFILL_MALICIOUS_RANGE_SQL = _backfilled_sql(sql.malicious(), "malicious")


def backfill_malicious_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill a time range of the malicious table by rescoring events with the supplied decision tree."""
    reader = DatasetReader(spark, sf_dir)
    table = _copy_result_table(reader, "malicious", MALICIOUS)
    maintenance.backfill_malicious(
        reader.read("access_events"), reader.tree(), table, *BACKFILL_RANGE
    )
    return table.read()


RECONCILE_POPULAR_STORED_SQL = f"""
    WITH counted AS {sql.popular()},
    kept AS (
        FROM {sql.stored("popular")} WHERE window_end_ms
        BETWEEN (SELECT min(window_end_ms) FROM counted) AND (SELECT max(window_end_ms) FROM counted))
    SELECT site_section, window_end_ms, kept.hits AS stored_hits, counted.hits AS counted_hits,
        CASE WHEN kept.site_section IS NULL THEN 'missing' WHEN counted.hits IS NULL THEN 'extra'
            WHEN kept.hits = counted.hits THEN 'equal' ELSE 'differs' END AS verdict
    FROM kept FULL JOIN counted USING (site_section, window_end_ms)"""


def reconcile_popular_stored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile stored popularity counts against recomputed counts to find missing, stale and mismatched rows."""
    reader = DatasetReader(spark, sf_dir)
    return popularity.reconcile_popular(
        reader.results("popular"), reader.read("access_events")
    )


POPULAR_ROLLUPS_SQL = f"""
    SELECT grain, site_section, {sql.period_start("window_end_ms - 15000", "length_ms")} AS period_start_ms,
        count(*) AS stored_windows, sum(hits)::BIGINT AS hits, max(hits) AS peak_hits
    FROM (
        SELECT *, unnest(['minute', 'hour', 'day']) AS grain, unnest([60000, 3600000, 86400000]) AS length_ms
        FROM {sql.stored("popular")})
    GROUP BY ALL"""


def popular_rollups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write minute, hour and day rollups of the popularity counts for long dashboard ranges."""
    rollups = popularity.popular_rollups(
        DatasetReader(spark, sf_dir).results("popular")
    )
    return save_table(rollups, create_workspace(spark, "rollups"), "grain")


def _copy_result_table(
    reader: DatasetReader, name: str, layout: ResultLayout
) -> ResultTable:
    return ResultTable(create_workspace(reader.spark, name), layout).upsert(
        reader.results(name)
    )


def _prepare_dump_files(workspace: Folder, sf_dir: str, dump_format: str) -> Folder:
    lines = (
        DatasetReader(workspace.spark, sf_dir)
        .read("result_dump")
        .filter(col("dump_format") == dump_format)
    )
    return restore_dump_files(lines, workspace / "dump")

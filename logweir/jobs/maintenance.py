"""Idempotent batch jobs that restore, backfill and export result tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from logweir.detection.scoring import malicious_counts, score_requests
from logweir.detection.tree_table import AnyTree
from logweir.functions.times import WINDOW_MS
from logweir.operators.frames import cached, union_by_name
from logweir.operators.latency import latency_stats
from logweir.operators.popularity import popular_pages
from logweir.operators.series import build_chart_payloads, build_dashboard_response
from logweir.schemas import Field
from logweir.sources.datasets import JsonDataset
from logweir.sources.dumps import read_json_rows, read_table_dump
from logweir.sources.results import (
    MALICIOUS,
    ResultStore,
    ResultTable,
    ResultTables,
    get_latest_per_key,
)
from logweir.sources.versions import VersionedFolder, save_table
from logweir.storage import Folder

# Schema of a converted dump row, as read by load_result_rows.
CONVERTED_ROW = (
    Field("window_date", "date", "date"),
    Field("window_end_ms", "timestamp", "bigint"),
    Field("requests", "value", "bigint"),
)


def import_result_dump(
    dump: Folder, table: ResultStore, output: Folder, numbered: bool = False
) -> None:
    """Upsert pipe-delimited dumps of request counts into the ``malicious`` table, keeping the latest line per key.

    The rows are also saved as JSON in ``output/converted``, and malformed lines in ``output/rejected``.
    """
    with cached(read_table_dump(dump, numbered)) as lines:
        converted = JsonDataset(output / "converted", CONVERTED_ROW).save(
            _quarantine_and_deduplicate(lines, output / "rejected")
        )
    table.upsert(_with_null_flagged(converted.load()))


def load_result_rows(
    dump: Folder, table: ResultStore, output: Folder, numbered: bool = False
) -> None:
    """Upsert request counts from JSON lines, keeping the latest per key. Malformed lines go to ``output/rejected``."""
    with cached(read_json_rows(dump, numbered)) as lines:
        table.upsert(
            _with_null_flagged(_quarantine_and_deduplicate(lines, output / "rejected"))
        )


def restore_results(
    tables: ResultTables,
    snapshots: Iterable[DataFrame],
    table_dump: Folder,
    json_dump: Folder,
    output: Folder,
    numbered: bool = False,
) -> None:
    """Restore the three result tables from ``snapshots``, then upsert dumps of both formats into ``malicious``.

    The latest dump line per key is kept, regardless of format. Malformed lines go to ``output/rejected``.
    """
    for table, snapshot in zip(tables, snapshots, strict=True):
        table.upsert(snapshot)
    with cached(
        union_by_name(
            read_table_dump(table_dump, numbered), read_json_rows(json_dump, numbered)
        )
    ) as lines:
        tables.malicious.upsert(
            _with_null_flagged(_quarantine_and_deduplicate(lines, output / "rejected"))
        )


def backfill_popular(
    access: DataFrame, table: ResultTable, start_ms: int, end_ms: int
) -> None:
    """Recompute page counts for the windows ending in a range, replacing all existing rows in that range."""
    table.replace_range(
        popular_pages(_filter_to_window_range(access, start_ms, end_ms)),
        start_ms,
        end_ms,
    )


def backfill_latency(
    access: DataFrame, client: DataFrame, table: ResultTable, start_ms: int, end_ms: int
) -> None:
    """Recompute and replace latency in a range. This is stateless, so several times faster than streaming the history."""
    table.replace_range(
        latency_stats(_filter_to_window_range(access, start_ms, end_ms), client),
        start_ms,
        end_ms,
    )


def backfill_malicious(
    access: DataFrame, tree: AnyTree, table: ResultTable, start_ms: int, end_ms: int
) -> None:
    """Recompute and replace flagged request counts in a range, e.g. after a model change."""
    table.replace_range(
        malicious_counts(
            score_requests(_filter_to_window_range(access, start_ms, end_ms), tree)
        ),
        start_ms,
        end_ms,
    )


def export_dashboard(
    popular: DataFrame,
    latency: DataFrame,
    malicious: DataFrame,
    ranges: Mapping[str, tuple[int, int]],
    output: Folder,
) -> DataFrame:
    """Write the dashboard response for each range and chart as JSON, one line per series, and return the written rows."""
    responses = build_dashboard_response(popular, latency, malicious, ranges)
    with VersionedFolder(output).new() as staging_dir:
        responses.write.partitionBy("range_name", "chart").json(
            staging_dir.path, ignoreNullFields=False
        )
    return output.spark.read.json(
        VersionedFolder(output).current().path, responses.schema
    ).select(*responses.columns)


def publish_chart_answers(
    results: Iterable[DataFrame],
    output: Folder,
    ranges: Iterable[tuple[int, int]] = (),
    period_ms: int | None = None,
) -> DataFrame:
    """Write the output of ``build_chart_payloads`` for the three result tables, and return the written rows.

    Each partition, ``chart=<chart>/start_ms=<start>/end_ms=<end>``, has a single file containing only its payload.
    """
    payloads = build_chart_payloads(*results, ranges, period_ms)
    partition_cols = ["chart", "start_ms", "end_ms"]
    with VersionedFolder(output).new() as staging_dir:
        # Opening a file costs more than writing it, so repartition across all cores even for a few payloads.
        repartitioned = payloads.repartition(
            output.spark.sparkContext.defaultParallelism, *partition_cols
        )
        repartitioned.write.partitionBy(*partition_cols).text(staging_dir.path)
    reader = output.spark.read.schema(
        "answer string, chart string, start_ms bigint, end_ms bigint"
    )
    return reader.text(VersionedFolder(output).current().path).select(*payloads.columns)


def _quarantine_and_deduplicate(lines: DataFrame, quarantine: Folder) -> DataFrame:
    """Quarantine invalid lines with their reason and raw text, and return the latest valid line per key."""
    save_table(
        lines.filter("reason IS NOT NULL").select("line_id", "reason", "line_text"),
        quarantine,
    )
    return get_latest_per_key(
        lines.filter("reason IS NULL").drop("reason", "line_text"),
        MALICIOUS.keys,
        "line_id",
    )


def _filter_to_window_range(access: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Filter to events that may fall in a window ending in the range, using a predicate that is pushed down to the scan."""
    return access.filter(col("ts_ms").between(start_ms - WINDOW_MS, end_ms))


def _with_null_flagged(counts: DataFrame) -> DataFrame:
    return counts.withColumn("flagged", lit(None).cast("bigint"))

from datetime import date
from types import SimpleNamespace

import pytest

from logweir.functions.times import DAY_MS, HOUR_MS
from logweir.jobs import maintenance
from logweir.session import create_small_dataframe
from logweir.sources.cassandra import (
    CassandraConnector,
    CassandraTable,
    FolderConnector,
    Login,
)
from logweir.sources.results import (
    MALICIOUS,
    POPULAR,
    ResultLayout,
    ResultTable,
    open_results,
    upsert_results,
)
from logweir.sources.versions import VersionedFolder, load_table
from logweir.storage import OwnFolder
from logweir.streaming.sinks import Batch
from tests.builders import T0, access_frame, request, rows, write_lines

STORED_ROWS = [
    ("a", T0 - DAY_MS, None),
    ("a", T0, 1),
    ("a", T0 + DAY_MS, 2),
    ("b", T0, 3),
]


@pytest.fixture
def counts(spark):
    return lambda *values: create_small_dataframe(spark, values, POPULAR.schema)


@pytest.fixture
def table(work, counts) -> ResultTable:
    return ResultTable(work / "popular", POPULAR).upsert(counts(*STORED_ROWS))


def versions(table: ResultTable) -> list[list[int]]:
    return [
        VersionedFolder(table.folder / name).numbers() for name in table.folder.names()
    ]


def test_missing_table_reads_as_empty(work, counts):
    table = ResultTable(work / "none", POPULAR)
    assert table.read().columns == ["site_section", "window_end_ms", "hits"]
    assert rows(table.upsert(counts()).read()) == []


def test_upsert_replaces_by_key_and_writes_only_affected_partitions(table, counts):
    for _ in range(2):
        table.upsert(counts(("a", T0, None), ("", T0, 9)))
    assert rows(table.read()) == [
        ("", T0, 9),
        STORED_ROWS[0],
        ("a", T0, None),
        *STORED_ROWS[2:],
    ]
    assert versions(table) == [[1], [1, 2, 3], [1]]


def test_upsert_keeps_latest_row_per_key_even_if_value_is_null(spark, table):
    duplicates_df = create_small_dataframe(
        spark, [("b", T0, 5, 1), ("b", T0, None, 2)], f"{POPULAR.schema}, line_id int"
    )
    assert ("b", T0, None) in rows(
        upsert_results(duplicates_df, table, newest="line_id").read()
    )


def test_range_read_prunes_day_partitions(table):
    result_df = table.read(T0, T0 + DAY_MS - 1)
    assert rows(result_df) == [("a", T0, 1), ("b", T0, 3)]
    assert len(result_df.inputFiles()) == 1


def test_upsert_does_not_rewrite_entire_day_partition(spark, work, counts):
    hourly_rows = [("a", T0 + hour * HOUR_MS, hour) for hour in range(24)]
    table = (
        ResultTable(work, POPULAR)
        .upsert(counts(*hourly_rows))
        .upsert(counts(("a", T0 + HOUR_MS, 99)))
    )
    assert rows(table.read()) == [
        hourly_rows[0],
        ("a", T0 + HOUR_MS, 99),
        *hourly_rows[2:],
    ]
    assert rows(
        spark.read.parquet(VersionedFolder(work / work.names()[0]).current().path),
        "hits",
    ) == [(99,)]


def test_upsert_deduplicates_out_of_range_window_with_null_date(spark, work):
    table = ResultTable(work, MALICIOUS)
    for requests in (1, 2):
        table.upsert(
            create_small_dataframe(
                spark, [(None, -(10**18), requests, 0)], MALICIOUS.schema
            )
        )
    assert rows(table.read(), "requests") == [(2,)]


def test_rejects_folder_that_is_not_a_result_table(work):
    with pytest.raises(ValueError, match="not a result table"):
        ResultTable(write_lines(work, "notes.txt", []), POPULAR)


def test_writer_purges_only_its_own_old_versions_and_keeps_version_numbers(
    table, counts, monkeypatch
):
    monkeypatch.setattr("logweir.sources.results.KEPT_VERSIONS", 1)
    new_writer = ResultTable(table.folder, POPULAR)
    day_partition = VersionedFolder(table.folder / table.folder.names()[1])
    for hits in range(3):
        new_writer.upsert(counts(("a", T0, hits)))
    assert day_partition.numbers() == [1, 2, 3, 4]
    assert [
        version
        for version in day_partition.numbers()
        if day_partition.at(version).names()
    ] == [1, 3, 4]


@pytest.mark.parametrize(
    "live_ms", [T0 + 15_000, T0 + HOUR_MS], ids=["in its slot", "elsewhere that day"]
)
def test_backfill_commits_despite_multiple_concurrent_upserts(
    table, counts, monkeypatch, live_ms
):
    monkeypatch.setattr("logweir.sources.results.KEPT_VERSIONS", 1)
    original_publish = OwnFolder.publish

    def publish_after_live_upserts(staging_dir, target):
        monkeypatch.setattr(OwnFolder, "publish", original_publish)
        for hits in range(4):
            table.upsert(counts(("live", live_ms, hits)))
        return staging_dir.publish(target)

    monkeypatch.setattr(OwnFolder, "publish", publish_after_live_upserts)
    ResultTable(table.folder, POPULAR).replace_range(counts(("a", T0, 999)), T0, T0)
    assert rows(table.read(T0, T0 + HOUR_MS)) == [("a", T0, 999), ("live", live_ms, 3)]


def test_backfill_removes_stale_rows_even_if_partition_becomes_empty(spark, table):
    events_df = access_frame(
        spark,
        [request(at=-1), request(at=-15_000), request(at=-15_001), request(at=DAY_MS)],
    )
    maintenance.backfill_popular(events_df, table, T0, T0 + DAY_MS)
    assert rows(table.read()) == [STORED_ROWS[0], ("a", T0, 2)]
    assert versions(table) == [[1], [1, 2], [1, 2]]


def test_retrying_partially_committed_batch_does_not_double_count(
    work, counts, monkeypatch
):
    table = ResultTable(
        work, ResultLayout(POPULAR.keys, f"{POPULAR.schema}, last_batch string")
    )
    two_day_df = counts(("a", T0, 1), ("a", T0 + DAY_MS, 10))
    table.accumulate(two_day_df, Batch("writer", 0), hits="old.hits + new.hits")

    def fail_on_second_partition(
        staging_dir, target, original_publish=OwnFolder.publish
    ):
        if versions(table) == [[1, 2], [1]]:
            raise OSError("made-up crash")
        return original_publish(staging_dir, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(OwnFolder, "publish", fail_on_second_partition)
        table.accumulate(two_day_df, Batch("writer", 1), hits="old.hits + new.hits")
    table.accumulate(two_day_df, Batch("writer", 1), hits="old.hits + new.hits")
    assert rows(table.read(), "hits") == [(2,), (20,)]


def test_upsert_retries_merge_after_write_conflict(table, counts, monkeypatch):
    stored_day, new_day = T0, T0 + 2 * DAY_MS

    def publish_after_concurrent_upsert(staging_dir, target):
        monkeypatch.undo()
        ResultTable(table.folder, POPULAR).upsert(
            counts(("rival", stored_day, 1), ("rival", new_day, 1))
        )
        return staging_dir.publish(target)

    monkeypatch.setattr(OwnFolder, "publish", publish_after_concurrent_upsert)
    table.upsert(counts(("mine", stored_day, 1), ("mine", new_day, 1)))
    assert rows(table.read()) == STORED_ROWS + [
        (section, day, 1)
        for section in ("mine", "rival")
        for day in (stored_day, new_day)
    ]


def test_dump_import_deduplicates_rows_and_rejects_malformed_lines(work):
    # The dumps, including the malformed lines, are synthetic.
    older_lines = [
        " date       | timestamp                       | value",
        "------------+---------------------------------+-------",
        " 2024-01-10 | 2024-01-10 00:00:00.000000+0000 |     1",
        " 2024-01-10 | 2024-01-10 00:00:15.000000+0000 |     2",
        " 2024-01-10 | 2024-01-10 01:00:15.000999+0100 |     3",
        "",
        "(3 rows)",
    ]
    malformed_lines = [
        " 2024-02-30 | 2024-01-10 00:00:00.000000+0000 |     4",
        " 2024-01-10 | 2024-01-10 00:00:00.000000+0000 |  many",
        " 2024-01-10 | 2024-01-10 00:00",
    ]
    newer_lines = [
        "2024-01-10|2024-01-10 00:00:00.000000+0000|null",
        "2024-01-09|2024-01-10 00:00:00.000000+0000|-5",
    ]
    dump_dir = write_lines(
        write_lines(work / "dump", "2.txt", newer_lines + malformed_lines),
        "1.txt",
        older_lines,
    )
    table = ResultTable(work / "table", MALICIOUS)
    for _ in range(2):
        maintenance.import_result_dump(dump_dir, table, work / "output")
    expected = [
        (date(2024, 1, 9), T0, -5),
        (date(2024, 1, 10), T0, None),
        (date(2024, 1, 10), T0 + 15_000, 3),
    ]
    assert rows(table.read().drop("flagged")) == expected
    rejected_df = load_table(
        work / "output" / "rejected", "line_text string, reason string"
    )
    assert dict(rejected_df.collect()) == dict(
        zip(malformed_lines, ["time", "number", "layout"])
    )


def test_loading_json_rows_replaces_whole_rows(spark, work):
    day = date(2024, 1, 10)
    stored_df = create_small_dataframe(
        spark,
        [(day, T0 + offset_ms, 7, 7) for offset_ms in (0, 15_000, 30_000)],
        MALICIOUS.schema,
    )
    table = ResultTable(work / "table", MALICIOUS).upsert(stored_df)
    lines = [
        f'{{"date": "2024-01-10", "timestamp": {T0}, "value": 1}}',
        '{"date": "2024-01-10", "timestamp": "2024-01-10 00:00:15.000000+0000"}',
        f'{{"date": "2024-01-10", "timestamp": "{T0 + 30_000}", "value": 3}}',
        f'{{"date": "2024-01-10", "timestamp": {T0 + 30_000}, "value": "3"}}',
        f'{{"date": "2024-01-10", "timestamp": {T0 + 30_000}, "value": 2147483648}}',
    ]
    maintenance.load_result_rows(
        write_lines(work / "dump", "rows.json", lines), table, work / "output"
    )
    assert rows(table.read()) == [
        (day, T0, 1, None),
        (day, T0 + 15_000, None, None),
        (day, T0 + 30_000, 7, 7),
    ]
    assert load_table(work / "output" / "rejected", "reason string").count() == 3


# Dummy host and credentials for testing.
LOGIN = Login("db.example", 9142, "reader", "not-a-real-password")


def test_cassandra_table_is_created_on_upsert_and_requires_credentials(
    spark, work, counts
):
    for batch_rows in (STORED_ROWS, [("a", T0, 7)]):
        table = CassandraTable(FolderConnector(work, LOGIN), "popular").upsert(
            counts(*batch_rows)
        )
    assert FolderConnector(work, LOGIN).load("popular").columns == [
        "path",
        "timestamp",
        "value",
    ]
    assert rows(table.read(T0, T0)) == [("a", T0, 7), ("b", T0, 3)]
    with pytest.raises(PermissionError):
        CassandraTable(FolderConnector(work, Login("db.example")), "popular").read()


def test_cassandra_connector_passes_credentials_on_every_operation(spark):
    assert isinstance(
        open_results(spark, "cassandra://db.example").latency, CassandraTable
    )
    assert LOGIN.password not in repr(LOGIN)
    statements, captured_configs = [], []

    def record_statement(statement: str) -> None:
        statements.append(statement)
        captured_configs.append(spark.conf.getAll)

    reader = SimpleNamespace(load=lambda **options: captured_configs.append(options))
    connector = CassandraConnector(
        SimpleNamespace(conf=spark.conf, sql=record_statement, read=reader), LOGIN
    )
    connector.create("popular")
    connector.load("popular")
    connector.append(
        "popular", SimpleNamespace(write=SimpleNamespace(save=reader.load))
    )
    assert [
        {"db.example", "9142", "reader", LOGIN.password} <= set(config.values())
        for config in captured_configs
    ] == [True] * 4
    assert all("IF NOT EXISTS" in statement for statement in statements)
    assert (
        "PARTITIONED BY (`path`) TBLPROPERTIES (clustering_key = 'timestamp.asc')"
        in statements[1]
    )
    assert LOGIN.password not in spark.conf.getAll.values()

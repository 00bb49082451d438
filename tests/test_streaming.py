"""Streaming job tests. Each step is a separate run, so multi-step tests also cover resuming from a checkpoint."""

import json
import os
import time
from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException

from logweir.detection.scoring import malicious_counts, score_requests
from logweir.functions.times import DAY_MS
from logweir.jobs import (
    deployments,
    detection,
    ingestion,
    latency,
    popularity,
    retraining,
)
from logweir.operators.bounded_latency import latency_by_load, latency_incidents
from logweir.operators.latency import latency_stats, latency_stats_by_start
from logweir.operators.popularity import popular_pages
from logweir.schemas import ACCESS, ENVELOPE
from logweir.sources.logfiles import read_collected_logs, read_log_lines
from logweir.sources.results import (
    LATENCY,
    MALICIOUS,
    POPULAR,
    ResultTable,
    ResultTables,
)
from logweir.sources.topics import (
    FolderBroker,
    read_envelopes,
    read_json_topic,
    write_json_topic,
)
from logweir.storage import Folder, OwnFolder
from logweir.streaming.runs import RunMode, Run
from logweir.streaming.sinks import ParquetSink, batch_sink, read_batches
from tests.builders import (
    TRUSTED_USER_AGENT,
    SMALL_TREE,
    T0,
    EventStreamSource,
    access_frame,
    make_access_line,
    answer,
    client_frame,
    make_client_line,
    request,
    rows,
    write_lines,
)


@pytest.fixture
def access(work) -> EventStreamSource:
    return EventStreamSource(work / "access")


@pytest.fixture
def client(work) -> EventStreamSource:
    return EventStreamSource(work / "client", client_frame)


@pytest.fixture
def long_backlog(access, client) -> None:
    """Write 25 MB of synthetic request IDs for one task. Only a hot key spread throughout has a matching response."""
    access.deliver(
        *(request(f"{i:01000d}" if i % 6 else "hot", i % 15_000) for i in range(30_000))
    )
    client.deliver(answer("hot", 15_000))


@pytest.fixture
def step(work) -> Callable:
    def run_once(job: Callable[[Run], object], mode: RunMode = RunMode.CATCH_UP) -> Run:
        with Run(work / "checkpoint", mode) as run:
            job(run)
        return run

    return run_once


@pytest.fixture
def crashing_step(step, monkeypatch) -> Callable:
    """Return a runner that crashes a job right after it publishes ``outputs`` folders, before the batch commits."""

    def run_until_crash(
        job: Callable[[Run], object], outputs: int = 1, mode: RunMode = RunMode.CATCH_UP
    ) -> None:
        published = []
        original_publish = OwnFolder.publish

        def publish_then_fail(staging_dir: OwnFolder, target: Folder) -> OwnFolder:
            published.append(original_publish(staging_dir, target))
            if len(published) == outputs:
                raise OSError("made-up crash")
            return published[-1]

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(OwnFolder, "publish", publish_then_fail)
            step(job, mode)

    return run_until_crash


@pytest.fixture
def older_report(work, access, client) -> Callable[[Run], None]:
    return lambda run: latency.latency_by_start_job(
        run, access.stream(), client.stream(), work / "windows"
    )


def read_emitted_windows(work: Folder) -> list[tuple]:
    return rows(
        read_batches(work / "windows", latency.LATENCY_BY_START).drop("epoch_day")
    )


def wait_until(condition: Callable[[], object]) -> None:
    deadline = time.monotonic() + 120
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.2)


def read_state_request_ids(work: Folder, query_name: str, **options: str) -> set[str]:
    state_df = work.spark.read.format("statestore").load(
        (work / "checkpoint" / query_name).path, **options
    )
    return {
        request_id
        for (request_id,) in state_df.select(
            "value.request_id" if options else "key.request_id"
        ).collect()
    }


def test_windows_are_written_once_when_the_watermark_passes(work, access, step):
    sink = ParquetSink(work / "counts")

    def deliver_and_run(
        *offsets_ms: int, mode: RunMode = RunMode.CATCH_UP
    ) -> tuple[list, int]:
        access.deliver(*(request(at=offset_ms) for offset_ms in offsets_ms))
        run = step(
            lambda run: popularity.count_requests(run, access.stream(), sink), mode
        )
        return [
            (end_ms - T0, count) for end_ms, count in rows(sink.read())
        ], run.dropped_late["requests"]

    assert deliver_and_run(1_000, 44_000) == ([], 0)
    assert deliver_and_run(2_000, 45_000) == ([(15_000, 2)], 0)
    assert deliver_and_run(3_000, None, mode=RunMode.DRAIN) == (
        [(15_000, 2), (45_000, 1), (60_000, 1)],
        1,
    )
    with pytest.raises(ValueError, match="was drained"):
        deliver_and_run(99_000)


def test_drain_fully_consumes_rate_limited_source(spark, work, access, step):
    for minute in range(5):
        access.deliver(request(at=minute * 60_000))
    rate_limited_reader = spark.readStream.schema(access.stream().schema).option(
        "maxFilesPerTrigger", 1
    )
    sink = ParquetSink(work / "counts")
    step(
        lambda run: popularity.count_requests(
            run, rate_limited_reader.parquet(access.folder.path), sink
        ),
        RunMode.DRAIN,
    )
    assert rows(sink.read(), "requests") == [(1,)] * 5


def test_drained_query_rejects_new_input_without_committing_it(work, access, step):
    sink = ParquetSink(work / "counts")
    commits_dir = work / "checkpoint" / "requests" / "commits"

    def drain() -> list[str]:
        step(
            lambda run: popularity.count_requests(run, access.stream(), sink),
            RunMode.DRAIN,
        )
        return commits_dir.names()

    access.deliver(request())
    initial_commits = drain()
    assert drain() == initial_commits
    access.deliver(request(at=60_000))
    with pytest.raises(StreamingQueryException, match="was drained"):
        drain()
    assert commits_dir.names() == initial_commits and rows(sink.read(), "requests") == [
        (1,)
    ]


def test_streaming_matches_batch_for_extreme_timestamps(spark, work, access, client):
    timestamps = [-3_600_000, T0, 253_370_000_000_000]
    requests = [request(str(ms), ts_ms=ms, http_code=404) for ms in timestamps]
    responses = [answer(str(ms), ms - T0 + 300) for ms in timestamps]
    access.deliver(*requests)
    client.deliver(*responses)
    tables = ResultTables.under(work / "results")
    final_sink = ParquetSink(work / "final")
    bounded_table = ResultTable(work / "bounded", latency.BOUNDED_LATENCY)
    with Run(work / "checkpoint") as run:
        popularity.popular_pages_job(run, access.stream(), tables.popular)
        popularity.write_final_popular_pages(run, access.stream(), final_sink)
        detection.malicious_access_job(
            run, access.stream(), SMALL_TREE, tables.malicious
        )
        latency.latency_job(run, access.stream(), client.stream(), tables.latency)
        latency.latency_by_start_job(
            run, access.stream(), client.stream(), work / "by-start"
        )
        latency.bounded_latency_job(
            run, access.stream(), client.stream(), bounded_table
        )
    log_dfs = access_frame(spark, requests), client_frame(spark, responses)
    assert (
        rows(tables.popular.read())
        == rows(final_sink.read())
        == rows(popular_pages(log_dfs[0]))
    )
    assert rows(tables.malicious.read()) == rows(
        malicious_counts(score_requests(log_dfs[0], SMALL_TREE))
    )
    assert rows(tables.latency.read()) == rows(latency_stats(*log_dfs))
    assert rows(read_batches(work / "by-start", latency.LATENCY_BY_START)) == rows(
        latency_stats_by_start(*log_dfs)
    )
    assert rows(bounded_table.read(), "window_end_ms") == rows(
        latency_incidents(*log_dfs), "end_ms"
    )
    assert rows(bounded_table.read(), "window_end_ms") == [
        (ms - ms % 15_000 + 15_000,) for ms in timestamps
    ]
    assert rows(latency_by_load(*log_dfs)) == [(1, 3, 3, 3, 300.0)]


def test_overflowing_timestamps_are_quarantined_without_closing_windows(
    spark, work, access, client
):
    counts_sink = ParquetSink(work / "counts")
    corrected_table = ResultTable(work / "corrected", popularity.CORRECTED_POPULAR)
    access.deliver(request(), request(ts_ms=2**63 - 1), request(ts_ms=-(2**63)))
    with Run(work / "checkpoint", RunMode.CATCH_UP) as run:
        popularity.count_requests(run, access.stream(), counts_sink)
        popularity.upsert_popular_pages(run, access.stream(), corrected_table)
        latency.latency_job(
            run,
            access.stream(),
            client.stream(),
            ResultTable(work / "latency", LATENCY),
        )
        archive = ingestion.archive_access(run, access.stream(), work / "archive")
    assert rows(counts_sink.read()) == []
    assert rows(corrected_table.read(), "hits") == [(1,)]
    assert rows(archive.read(), "event_hour") == [(None,), (None,), (0,)]
    assert run.set_aside == {"requests": 2, "corrections": 2, "latency-access": 2}
    for query_name in run.set_aside:
        assert rows(spark.read.parquet(run.quarantine(query_name).path), "ts_ms") == [
            (-(2**63),),
            (2**63 - 1,),
        ]


def test_popular_pages_recovers_from_crash_and_drops_late_rows(
    work, access, step, crashing_step
):
    table = ResultTable(work / "popular", POPULAR)

    def job(run: Run) -> None:
        popularity.popular_pages_job(run, access.stream(), table)

    access.deliver(request(at=1))
    crashing_step(job)
    for offsets_ms in ([2, 100_000], [100_001], [3]):
        access.deliver(*(request(at=offset_ms) for offset_ms in offsets_ms))
        step(job)
    assert rows(table.read()) == [("a", T0 + 15_000, 2), ("a", T0 + 105_000, 2)]


def test_ingestion_is_exactly_once_after_crash_between_topic_and_quarantine_writes(
    work, step, crashing_step
):
    broker = FolderBroker(work / "topics")
    logs_dir = write_lines(work / "logs", "1.log", [make_access_line("a"), "junk"])

    def job(run: Run) -> None:
        ingestion.ingest_access_log(
            run, read_log_lines(logs_dir, "access", "web-1"), broker, "events"
        )

    crashing_step(job)
    write_lines(logs_dir, "2.log", [make_access_line("a"), make_access_line("b")])
    step(job)
    assert rows(
        read_json_topic(broker, "events", ACCESS, streaming=False), "request_id"
    ) == [("a",), ("a",), ("b",)]
    (rejected,) = (
        json.loads(row.payload)
        for row in broker.read("events-rejected", streaming=False).collect()
    )
    assert (rejected["reason"], rejected["message"], rejected["host_name"]) == (
        "layout",
        "junk",
        "web-1",
    )


def test_two_applications_can_share_a_topic(work, access):
    broker = FolderBroker(work / "topics")
    access.deliver(request())
    for app_name in ("one", "other"):
        with Run(work / app_name) as run:
            write_json_topic(run, access.stream(), broker, "events", ACCESS)
    assert broker.read("events", streaming=False).count() == 2


def test_unmatched_events_and_open_latency_windows_persist_across_restarts(
    work, access, client, step, crashing_step
):
    table = ResultTable(work / "latency", LATENCY)

    def job(run: Run) -> None:
        latency.latency_job(run, access.stream(), client.stream(), table)

    access.deliver(request("a", 1_000), request("b", 14_999))
    client.deliver(answer("a", 1_003), answer("slow clock", -7_000_000))
    crashing_step(job)
    step(job)
    assert rows(table.read().drop("window_date")) == [(T0 + 15_000, 3, 3, 3.0)]
    access.deliver(request("slow clock", 20_000), request("a", 1_001))
    client.deliver(answer("b", 15_009))
    step(job, RunMode.DRAIN)
    expected = [
        (T0 + 15_000, 2, 10, 5.0),
        (T0 + 30_000, -7_020_000, -7_020_000, -7_020_000.0),
    ]
    assert rows(table.read().drop("window_date")) == expected


def test_latency_job_supports_repeated_drains(work, access, client, step):
    table = ResultTable(work / "latency", LATENCY)
    for request_id, offset_ms, latency_ms in (
        ("first", 0, 2),
        ("later", 600_000, 5),
        ("straggler", 1, 4),
    ):
        access.deliver(request(request_id, offset_ms))
        client.deliver(answer(request_id, offset_ms + latency_ms))
        step(
            lambda run: latency.latency_job(
                run, access.stream(), client.stream(), table
            ),
            RunMode.DRAIN,
        )
    assert rows(table.read().drop("window_date")) == [
        (T0 + 15_000, 2, 4, 3.0),
        (T0 + 615_000, 5, 5, 5.0),
    ]


def test_undeclared_hot_key_is_preaggregated_before_join(
    spark, work, access, client, step
):
    table = ResultTable(work / "latency", LATENCY)
    access.deliver(*(request("hot", offset_ms) for offset_ms in range(3_000)))
    client.deliver(*(answer("hot", offset_ms + 7) for offset_ms in range(3_000)))
    step(lambda run: latency.latency_job(run, access.stream(), client.stream(), table))
    assert rows(table.read(), "min_ms", "max_ms", "avg_ms") == [(-2_992, 3_006, 7.0)]
    assert (
        spark.read.format("statestore")
        .load((work / "checkpoint" / "latency").path, joinSide="right")
        .count()
        == 1
    )


def test_latency_job_bounds_task_memory_on_large_backlog(
    work, access, client, step, long_backlog, held_bytes
):
    table = ResultTable(work / "latency", LATENCY)
    step(lambda run: latency.latency_job(run, access.stream(), client.stream(), table))
    assert rows(table.read().drop("window_date")) == [(T0 + 15_000, 6, 15_000, 7_503.0)]
    assert max(held_bytes.value) < 12 << 20


def test_latency_by_start_resumes_with_new_input(
    work, access, client, step, crashing_step
):
    def job(run: Run) -> None:
        latency.latency_by_start_job(
            run, access.stream(), client.stream(), work / "windows"
        )

    access.deliver(request("a", 0), request("b", 60_000), request("c", 60_001))
    client.deliver(answer("a", 3), answer("b", 60_002))
    crashing_step(job, outputs=2)
    client.deliver(answer("c", 60_009))
    step(job, RunMode.DRAIN)
    actual = rows(
        read_batches(work / "windows", latency.LATENCY_BY_START).drop("epoch_day")
    )
    assert actual == [(T0, -3, -3, -3), (T0 + 60_000, -8, -2, -5)]


def test_latency_by_start_bounds_task_memory_on_large_backlog(
    work, access, client, step, long_backlog, held_bytes
):
    output_dir = work / "windows"
    step(
        lambda run: latency.latency_by_start_job(
            run, access.stream(), client.stream(), output_dir
        ),
        RunMode.DRAIN,
    )
    assert rows(
        read_batches(output_dir, latency.LATENCY_BY_START).drop("epoch_day")
    ) == [(T0, -15_000, -6, -7_503)]
    assert max(held_bytes.value) < 12 << 20


@pytest.mark.parametrize("first_mode", [RunMode.DRAIN, RunMode.CATCH_UP])
def test_join_is_stateful_only_if_more_input_can_arrive(
    spark, work, access, client, step, older_report, first_mode
):
    access.deliver(
        request("a"),
        request("a"),
        request("a", 15_000),
        request(""),
        request("a", None),
        request(None),
    )
    access.deliver(request("a", ts_ms=2**63 - 1), request("a", ts_ms=2**60))
    client.deliver(
        answer("a", 3),
        answer("a", 3),
        answer("", -900_000),
        answer("a", None),
        answer(None, 0),
    )
    run = step(older_report, first_mode)
    assert set(run.set_aside) == {"latency-by-start-access", "latency-by-start"}
    step(older_report, RunMode.DRAIN)
    assert read_emitted_windows(work) == [
        (T0, -3, 900_000, 179_997),
        (T0 + 15_000, 14_997, 14_997, 14_997),
    ]
    assert [
        spark.read.parquet(run.quarantine(query_name).path).count()
        for query_name in run.set_aside
    ] == [1, 1]
    metadata_df = spark.read.format("state-metadata").load(
        (work / "checkpoint" / "latency-by-start").path
    )
    assert (("symmetricHashJoin",) in rows(metadata_df, "operatorName")) == (
        first_mode is RunMode.CATCH_UP
    )


def test_drain_task_count_scales_with_larger_input(
    work, access, client, step, older_report, monkeypatch
):
    monkeypatch.setattr(latency, "_EVENTS_PER_TASK", 100)
    access.deliver(*(request(str(i)) for i in range(550)))
    client.deliver(*(answer(str(i), 3) for i in range(90)))
    step(older_report, RunMode.DRAIN)
    assert read_emitted_windows(work) == [(T0, -3, -3, -3)]
    assert (
        len((work / "checkpoint" / "latency-by-start-backlog" / "joined").names()) == 6
    )


def test_initial_drain_with_empty_client_stream_emits_nothing(
    work, access, step, older_report
):
    access.deliver(request())
    step(older_report, RunMode.DRAIN)
    assert read_emitted_windows(work) == []


@pytest.mark.parametrize("mode", [RunMode.DRAIN, RunMode.CATCH_UP])
def test_drain_interrupted_during_join_accepts_new_input(
    work, access, client, step, older_report, monkeypatch, mode
):
    def fail(*_) -> None:
        raise OSError("made-up crash")

    access.deliver(request("a"), request("b"))
    client.deliver(answer("a", 3))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(OwnFolder, "publish", fail)
        step(older_report, RunMode.DRAIN)
    client.deliver(answer("b", 9))
    step(older_report, mode)
    step(older_report, RunMode.DRAIN)
    assert read_emitted_windows(work) == [(T0, -9, -3, -6)]


def test_drain_interrupted_after_join_completes_and_rejects_new_input(
    work, access, client, step, crashing_step, older_report
):
    access.deliver(request("a"), request("b", 60_000))
    client.deliver(answer("a", 3), answer("b", 60_002))
    crashing_step(older_report, outputs=3, mode=RunMode.DRAIN)
    assert read_emitted_windows(work) == [(T0, -3, -3, -3)]
    step(older_report, RunMode.DRAIN)
    client.deliver(answer("a", 9))
    with pytest.raises(StreamingQueryException, match="was drained"):
        step(older_report, RunMode.DRAIN)
    with pytest.raises(ValueError, match="was drained"):
        step(older_report)
    assert read_emitted_windows(work) == [(T0, -3, -3, -3), (T0 + 60_000, -2, -2, -2)]


def test_flagged_counts_resume_with_new_input(work, access, step, crashing_step):
    table = ResultTable(work / "malicious", MALICIOUS)

    def job(run: Run) -> None:
        detection.malicious_access_job(run, access.stream(), SMALL_TREE, table)

    access.deliver(request(), request(http_code=404))
    crashing_step(job)
    access.deliver(request(http_code=404), request(at=15_000))
    step(job)
    assert rows(table.read().drop("window_date")) == [
        (T0 + 15_000, 3, 2),
        (T0 + 30_000, 1, 0),
    ]


def write_collected_log(
    logs_dir: Folder, tag: str, file_name: str, lines: list[str], age_days: int = 0
) -> None:
    path = f"log_tag={tag}/host_name=web-1/file_path={tag}.log/{file_name}"
    write_lines(logs_dir, path, lines)
    os.utime((logs_dir / path).path, (time.time() - age_days * 86_400,) * 2)


def test_shipping_routing_and_relaying_resume_with_a_month_old_file(
    work, step, crashing_step
):
    broker = FolderBroker(work / "topics")
    logs_dir = work / "logs"

    def ship(run: Run) -> None:
        ingestion.route_envelopes(
            run,
            read_collected_logs(logs_dir),
            broker,
            {"access": "raw", "client": "raw"},
        )

    def route(_: Run) -> None:
        with Run(work / "routing", RunMode.CATCH_UP) as run:
            ingestion.route_envelopes(
                run,
                read_envelopes(broker, "raw"),
                broker,
                {"access": "a", "client": "c"},
            )

    def relay(run: Run) -> None:
        ingestion.relay_envelopes(run, broker.read("a"), broker, "relayed")

    write_collected_log(logs_dir, "access", "1", ["one", "one"])
    write_collected_log(logs_dir, "client", "1", ["other"])
    for job in (ship, route, relay):
        crashing_step(job)
    write_collected_log(logs_dir, "access", "2", ["restored"], age_days=30)
    for job in (ship, route, relay):
        step(job)
    for topic, expected in (
        ("relayed", [("one",), ("one",), ("restored",)]),
        ("c", [("other",)]),
    ):
        assert (
            rows(read_json_topic(broker, topic, ENVELOPE, streaming=False), "message")
            == expected
        )


def test_relay_distributes_identical_payloads_evenly_across_partitions(work, step):
    broker = FolderBroker(
        write_lines(work / "topics", "raw/part", ['{"message": "same"}'] * 1_000)
    )
    step(
        lambda run: ingestion.relay_envelopes(
            run, broker.read("raw"), broker, "relayed"
        )
    )
    assert sorted(
        Counter(
            rows(broker.read("relayed", streaming=False), "topic_partition")
        ).values()
    ) == [333, 333, 334]


@pytest.mark.parametrize(
    "by_position", [False, True], ids=["from logs", "from envelopes"]
)
def test_deployment_resumes_with_new_input(
    spark, work, step, crashing_step, by_position
):
    logs_dir = work / "logs"
    broker = FolderBroker(work / "topics")
    tables = ResultTables.under(work / "results")

    def job(run: Run) -> None:
        envelopes_df = read_collected_logs(logs_dir)
        if by_position:
            deployments.run_envelope_pipeline(
                run, envelopes_df, work / "events", broker, SMALL_TREE, tables
            )
        else:
            deployments.logs_to_results(
                run, envelopes_df, work / "events", SMALL_TREE, tables
            )

    write_collected_log(
        logs_dir,
        "access",
        "1",
        [make_access_line("a"), make_access_line("b", status=404), "junk"],
    )
    write_collected_log(logs_dir, "client", "1", [make_client_line("a", 3)])
    crashing_step(job)
    write_collected_log(logs_dir, "access", "2", [make_access_line("c", 5)])
    write_collected_log(logs_dir, "client", "2", [make_client_line("b", 9)])
    step(job, RunMode.DRAIN)
    assert rows(tables.popular.read(), "hits") == [(3,)]
    assert rows(tables.latency.read(), "min_ms", "max_ms", "avg_ms") == [(3, 9, 6.0)]
    assert rows(tables.malicious.read(), "requests", "flagged") == [(3, 1)]
    rejected_df = spark.read.parquet((work / "events" / "access").path).filter(
        "outcome = 'rejected'"
    )
    assert rows(rejected_df, "message") == [("junk",)]
    if by_position:
        assert broker.read("access-cleaned", streaming=False).count() == 3


def test_bounded_latency_matches_within_one_minute_then_evicts_state(
    work, access, client, step
):
    table = ResultTable(work / "latency", latency.BOUNDED_LATENCY)

    def job(run: Run) -> None:
        latency.bounded_latency_job(run, access.stream(), client.stream(), table)

    access.deliver(
        request("a", 119_999), request("b", 119_999), request("now", 209_000)
    )
    step(job)
    client.deliver(answer("a", 179_999), answer("b", 180_000), answer("later", 900_000))
    step(job)
    assert rows(table.read()) == [(T0 + 120_000, 1, 60_000, 60_000, 60_000.0)]
    assert read_state_request_ids(work, "bounded-latency") == {"later"}


def test_bounded_latency_joins_all_duplicates_and_skips_nulls(
    work, access, client, step
):
    table = ResultTable(work / "latency", latency.BOUNDED_LATENCY)

    def job(run: Run) -> None:
        latency.bounded_latency_job(run, access.stream(), client.stream(), table)

    access.deliver(request(None), request("a", None))
    client.deliver(answer(None, 0), answer("a", None))
    step(job)
    assert rows(table.read()) == []
    access.deliver(request("a"), request("a"), request(""))
    client.deliver(
        answer("a", 5), answer("a", 5), answer("", -60_000), answer("", -60_001)
    )
    step(job, RunMode.DRAIN)
    assert rows(table.read()) == [(T0 + 15_000, 5, -60_000, 5, -11_996.0)]


def test_unmatched_requests_are_reported_once_when_client_stream_is_idle(
    work, access, client, step, crashing_step
):
    def job(run: Run) -> None:
        latency.report_unmatched_requests(
            run, access.stream(), client.stream(), work / "alone", TRUSTED_USER_AGENT
        )

    access.deliver(
        request("answered"),
        request("alone"),
        request("browser", user_agent="Browser/1"),
    )
    step(job)
    client.deliver(answer("answered", 60_000), answer("alone", -60_001))
    access.deliver(request("waiting", 900_000))
    crashing_step(job)
    step(job)
    assert rows(read_batches(work / "alone", "request_id string")) == [("alone",)]
    assert read_state_request_ids(work, "unanswered") == {"waiting"}
    step(job, RunMode.DRAIN)
    assert rows(read_batches(work / "alone", "request_id string")) == [
        ("alone",),
        ("waiting",),
    ]


def test_unmatched_requests_preserve_columns_and_duplicates(work, access, client, step):
    def job(run: Run) -> None:
        latency.report_unmatched_requests(
            run, access.stream(), client.stream(), work / "alone", TRUSTED_USER_AGENT
        )

    step(job)
    access.deliver(
        *(
            request(request_id, url_path=path)
            for request_id in ("answered", "")
            for path in ("/a", "/a", "/b", None)
        )
    )
    access.deliver(request(None), request("untimed", None), request("answered", 60_001))
    client.deliver(
        answer("answered", 0), answer("answered", 0), answer("", None), answer(None, 0)
    )
    step(job)
    assert (work / "alone").names() == []
    step(job, RunMode.DRAIN)
    actual = rows(
        read_batches(work / "alone", "request_id string, ts_ms bigint, url_path string")
    )
    assert actual == [
        *(("", T0, path) for path in (None, "/a", "/a", "/b")),
        ("answered", T0 + 60_001, "/a"),
    ]


@pytest.mark.parametrize(
    ("max_gap_ms", "latencies", "waiting"),
    [(None, [3, 900_000], {"a", "b", "z"}), (60_000, [3], {"z"})],
)
def test_stream_join_matches_events_across_restart(
    work, access, client, step, max_gap_ms, latencies, waiting
):
    sink = ParquetSink(work / "pairs")

    def make_job(hot_keys: list[str]) -> Callable:
        streams = access.stream(), client.stream()
        return lambda run: latency.write_pairs(
            run, *streams, sink, max_gap_ms, hot_access=hot_keys
        )

    access.deliver(request("a", 0), request("b", 0))
    step(make_job(["a"]))
    access.deliver(request("z", 900_000))
    client.deliver(answer("a", 3), answer("b", 900_000))
    step(make_job(["b"]))
    assert [latency_ms for _, latency_ms in rows(sink.read())] == latencies
    assert read_state_request_ids(work, "pairs", joinSide="left") == waiting


@pytest.mark.parametrize("retention_ms", [None, 60_000])
def test_deduplicates_across_runs(work, access, step, crashing_step, retention_ms):
    broker = FolderBroker(work / "topics")

    def job(run: Run) -> None:
        ingestion.dedupe_access(run, access.stream(), broker, "distinct", retention_ms)

    access.deliver(request("a"), request("a"), request("untimed", None))
    crashing_step(job)
    access.deliver(request("a"), request("a", referer=""), request("a", 1))
    step(job)
    deduped_df = read_json_topic(broker, "distinct", ACCESS, streaming=False)
    assert rows(deduped_df, "ts_ms", "referer") == [
        (T0, None),
        (T0, ""),
        (T0 + 1, None),
    ]


def test_popular_pages_upsert_includes_arbitrarily_late_rows(
    work, access, step, crashing_step
):
    table = ResultTable(work / "popular", popularity.CORRECTED_POPULAR)

    def job(run: Run) -> None:
        popularity.upsert_popular_pages(run, access.stream(), table)

    access.deliver(request(), request(), request(at=90_000_000))
    step(job)
    access.deliver(request())
    crashing_step(job)
    step(job)
    assert rows(table.read(), "hits", "first_hits", "writes") == [(1, 1, 1), (3, 2, 2)]


def test_path_summaries_are_idempotent_on_batch_replay(
    work, access, step, crashing_step
):
    def job(run: Run) -> None:
        popularity.track_heavy_paths(run, access.stream(), work / "summaries")

    access.deliver(request())
    crashing_step(job)
    access.deliver(request(), request(url_path=None))
    step(job)
    assert popularity.read_path_summary(work / "summaries").first()[:3] == (
        [("/a", 2)],
        2,
        0,
    )


def test_burst_spans_restart_and_closes_when_benign_traffic_advances_watermark(
    work, access, step
):
    alerts_sink = ParquetSink(work / "alerts")

    def job(run: Run) -> None:
        detection.alert_on_bursts(
            run, access.stream(), SMALL_TREE, alerts_sink, at_least=3
        )

    access.deliver(request(at=0, http_code=404), request(at=30_000, http_code=404))
    step(job)
    access.deliver(
        request(at=60_000, http_code=404),
        request(at=75_000),
        request(at=90_001, http_code=404),
    )
    access.deliver(request(at=500_000))
    step(job)
    assert rows(alerts_sink.read()) == [("192.0.2.1", T0, T0 + 60_000, 3)]


@pytest.mark.parametrize(
    "outputs",
    [1, 2, 3],
    ids=["after the model", "after the labels", "after the counts"],
)
def test_retrained_model_is_used_after_crash_recovery(
    work, access, step, crashing_step, outputs
):
    table = ResultTable(work / "counts", retraining.RETRAINED_COUNTS)

    def job(run: Run) -> None:
        retraining.score_and_retrain(
            run, access.stream(), SMALL_TREE, table, TRUSTED_USER_AGENT, min_rows=50
        )

    def deliver_batch(offset_ms: int) -> None:
        access.deliver(
            *(
                request(str(i), offset_ms, http_method="DELETE" if i < 40 else "GET")
                for i in range(100)
            )
        )

    # The initial tree ignores the HTTP method. The retrained tree learns from the labels to flag DELETE requests.
    deliver_batch(0)
    step(job)
    deliver_batch(15_000)
    crashing_step(job, outputs)
    step(job)
    assert rows(table.read(), "requests", "flagged", "first_model", "last_model") == [
        (100, 0, 0, 0),
        (100, 40, 1, 1),
    ]


def test_future_timestamp_does_not_stall_retraining(work, access, step, caplog):
    table = ResultTable(work / "counts", retraining.RETRAINED_COUNTS)
    access.deliver(request("tomorrow", DAY_MS))
    for offset_ms, count in ((0, 10), (15_000, 100), (30_000, 100)):
        access.deliver(
            *(
                request(str(i), offset_ms, http_method="DELETE" if i % 5 < 2 else "GET")
                for i in range(count)
            )
        )
        step(
            lambda run: retraining.score_and_retrain(
                run, access.stream(), SMALL_TREE, table, TRUSTED_USER_AGENT, min_rows=50
            )
        )
    windows = rows(table.read(), "window_end_ms", "flagged", "last_model")
    assert [row[1:] for row in windows[:3]] == [(0, 0), (0, 0), (40, 2)]
    assert "batch 1 keeps the old model" in caplog.text


def test_live_deployment_starts_with_empty_source_directory(work):
    logs_dir = (work / "logs").create()
    tables = ResultTables.under(work / "results")
    with Run(work / "checkpoint", RunMode.LIVE, interval_ms=200) as run:
        deployments.logs_to_results(
            run, read_collected_logs(logs_dir), work / "events", SMALL_TREE, tables
        )
        run.queries["popular"].processAllAvailable()
        write_collected_log(logs_dir, "access", "1", [make_access_line("a"), "junk"])
        write_collected_log(logs_dir, "client", "1", [make_client_line("a", 3)])
        wait_until(
            lambda: tables.latency.read().count() or not run.queries["latency"].isActive
        )
        run.stop()
    assert rows(tables.latency.read(), "max_ms") == [(3,)]


def test_live_run_processes_input_as_it_arrives(work, access, client):
    table = ResultTable(work / "latency", LATENCY)
    with Run(work / "checkpoint", RunMode.LIVE, interval_ms=200) as run:
        latency.latency_job(run, access.stream(), client.stream(), table)
        access.deliver(request("a", 0), request("b", 60_000))
        client.deliver(answer("a", 7), answer("b", 60_001))
        wait_until(lambda: table.read().count())
        run.stop()
    assert rows(table.read(), "window_end_ms", "max_ms") == [
        (T0 + 15_000, 7),
        (T0 + 75_000, 1),
    ]


def test_log_shipping_starts_with_empty_source_directory(work):
    broker = FolderBroker(work / "topics")
    logs_dir = (work / "logs").create()
    with Run(work / "checkpoint", RunMode.LIVE, interval_ms=200) as run:
        ingestion.route_envelopes(
            run, read_collected_logs(logs_dir), broker, {"access": "raw"}
        )
        run.queries["routes"].processAllAvailable()
        write_lines(
            logs_dir, "log_tag=access/host_name=web-1/file_path=a.log/part", ["line"]
        )
        wait_until(lambda: (work / "topics" / "raw").names())
        run.stop()
    shipped_df = read_json_topic(broker, "raw", ENVELOPE, streaming=False)
    assert rows(shipped_df, "host_name", "message") == [("web-1", "line")]


def test_query_failure_stops_other_queries(work, access):
    def fail(*_) -> None:
        raise OSError("made-up crash")

    access.deliver(request())
    with pytest.raises(StreamingQueryException), Run(
        work / "checkpoint", RunMode.LIVE
    ) as run:
        run.start("healthy", access.stream(), ParquetSink(work / "copy"))
        run.start("failing", access.stream(), batch_sink(fail))
    assert not run.queries["healthy"].isActive

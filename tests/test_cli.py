import json
from pathlib import Path

import pytest

from logweir.cli import main, parse_options
from logweir.commands import COMMANDS
from logweir.detection.pmml import tree_to_pmml
from logweir.session import create_small_dataframe
from logweir.sources.cassandra import FolderConnector, Login
from logweir.sources.results import ResultTables
from logweir.sources.topics import FolderBroker
from logweir.sources.versions import load_table
from tests.builders import (
    TRUSTED_USER_AGENT,
    SMALL_TREE,
    T0,
    make_access_line,
    make_client_line,
    rows,
    write_lines,
)

ACCESS_LINES = [
    make_access_line("a", 0, "/cart/7"),
    make_access_line("b", 1_000, "/", 404),
    "junk",
]
CLIENT_LINES = [make_client_line("a", 3), make_client_line("b", 1_009)]

TIME_RANGE_ARGS = f"--start-ms {T0} --end-ms {T0 + 15_000}"
TOPIC_ARGS = "--access-topic access --client-topic client"
TRUSTED_AGENT_ARGS = ["--trusted-agent", TRUSTED_USER_AGENT]


@pytest.fixture
def logweir(work, capsys):
    """Provide a function that runs a CLI command and returns its stdout. ``@`` expands to the test directory."""

    def run_command(command: str, *extra_args: str) -> str:
        main(
            [arg.replace("@", f"{work.path}/") for arg in command.split()]
            + list(extra_args)
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def drain(logweir):
    def run_in_drain_mode(command: str, *extra_args: str) -> str:
        return logweir(
            f"{command} --broker @topics --checkpoint @{command.split()[0]}.state --mode drain",
            *extra_args,
        )

    return run_in_drain_mode


@pytest.fixture
def logs(work):
    SMALL_TREE.save(work / "model")
    for tag, lines in (("access", ACCESS_LINES), ("client", CLIENT_LINES)):
        write_lines(
            work / "logs",
            f"log_tag={tag}/host_name=web-1/file_path=%2Fvar%2F{tag}.log/part",
            lines,
        )


@pytest.fixture
def events(work):
    SMALL_TREE.save(work / "model")
    fields = {
        "ip": "192.0.2.1",
        "method": "GET",
        "path": "/a",
        "userAgent": TRUSTED_USER_AGENT,
    }
    access_events = [
        fields
        | {"user": str(n), "timestamp": T0 + n, "httpCode": 404 if n % 2 else 200}
        for n in range(200)
    ]
    write_lines(
        work / "topics", "access/part", [json.dumps(event) for event in access_events]
    )
    client_events = [{"user": str(n), "timestamp": T0 + 2 * n} for n in range(199)]
    write_lines(
        work / "topics", "client/part", [json.dumps(event) for event in client_events]
    )


def read_payloads(work, topic: str) -> list[str]:
    return [
        row.payload
        for row in FolderBroker(work / "topics").read(topic, streaming=False).collect()
    ]


def assert_dashboard_populated(work) -> None:
    popular, latency, malicious = (
        table.read() for table in ResultTables.under(work / "results")
    )
    assert rows(popular, "site_section", "hits") == [("cart", 1), ("default", 1)]
    assert rows(latency, "min_ms", "max_ms", "avg_ms") == [(3, 9, 6.0)]
    assert rows(malicious, "requests", "flagged") == [(2, 1)]


@pytest.mark.parametrize("command", COMMANDS)
def test_rejects_missing_arguments(command, capsys):
    with pytest.raises(SystemExit):
        parse_options([command])
    assert "the following arguments are required" in capsys.readouterr().err


@pytest.mark.parametrize(
    "wrong",
    [["--start-ms", "1.5"], ["--end-ms", "now"], ["--store", " "], ["--chart", "pie"]],
)
def test_rejects_malformed_arguments(wrong):
    with pytest.raises(SystemExit):
        parse_options(
            [
                *f"series --store results --chart popular {TIME_RANGE_ARGS}".split(),
                *wrong,
            ]
        )


def test_rate_limited_drain_counts_every_request(work, drain):
    for i in range(3):
        write_lines(work / "topics", f"access/{i}", [json.dumps({"timestamp": T0 + i})])
    drain(
        "visitors --source access --output @output --broker-option maxFilesPerTrigger=1"
    )
    assert rows(work.spark.read.parquet(f"{work.path}/output"), "requests") == [(3,)]


def test_store_credentials_are_passed_to_connector(logweir, work, monkeypatch):
    # Use dummy credentials and a local directory as a fake store.
    logins = []

    def fake_connector(_, login):
        logins.append(login)
        return FolderConnector(work / "store", login)

    monkeypatch.setattr("logweir.sources.results.CassandraConnector", fake_connector)
    monkeypatch.setenv("LOGWEIR_STORE_PASSWORD", "not-a-real-password")
    write_lines(
        work / "table",
        "dump.txt",
        ["2024-01-10 | 2024-01-10 00:00:00.000000+0000 | 41"],
    )
    write_lines(work / "json", "dump.json", [])
    store_args = (
        "--store cassandra://a.example,b.example --store-port 9142 --store-user reader"
    )
    logweir(
        f"restore --results @saved --dump @table --json-dump @json --output @restored {store_args}"
    )
    assert "|41" in logweir(f"show --chart malicious {store_args}")
    assert (
        logins
        == [Login("a.example,b.example", 9142, "reader", "not-a-real-password")] * 2
    )


def test_quarantine_replay_is_idempotent_after_crash(work, logweir, monkeypatch):
    # Synthetic malformed lines: one with a double space, one with a prefix, and one that cannot be repaired.
    malformed_rows = [
        ("access", ACCESS_LINES[0].replace(" ", "  ", 1)),
        ("client", f"<13>{CLIENT_LINES[0]}"),
        ("mail", "x"),
    ]
    lines_df = create_small_dataframe(
        work.spark,
        [("access", ACCESS_LINES[1]), *malformed_rows],
        "log_tag string, line_text string",
    )
    lines_df.write.parquet(f"{work.path}/lines")
    logweir("quarantine --lines @lines --quarantine @held")
    replay_command = f"replay --quarantine @held --broker @topics {TOPIC_ARGS}"
    original_write = FolderBroker.write

    def write_then_fail(*args) -> None:
        original_write(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FolderBroker, "write", write_then_fail)
        logweir(replay_command)
    for _ in range(3):
        logweir(f"{replay_command} --pattern ^<13>")
    assert [
        json.loads(payload)["path"] for payload in read_payloads(work, "access")
    ] == ["/cart/7"]
    assert [
        json.loads(payload)["resource"] for payload in read_payloads(work, "client")
    ] == ["/a"]
    assert rows(load_table(work / "held", lines_df.schema)) == [malformed_rows[2]]


def test_jobs_run_as_separate_applications(work, logs, logweir, drain):
    drain("ship --logs @logs --access-topic raw-access --client-topic raw-client")
    drain("parse-access --source raw-access --sink access")
    drain("parse-client --source raw-client --sink client")
    drain("popular --source access --store @results")
    drain(f"latency {TOPIC_ARGS} --store @results")
    drain("malicious --source access --model @model --store @results")
    assert_dashboard_populated(work)
    assert "junk" in logweir("preview --broker @topics --source access-rejected")
    assert "cart" in logweir("show --store @results --chart popular")
    stdout = logweir(
        f"series --store @results --chart malicious --value flagged {TIME_RANGE_ARGS}"
    )
    assert json.loads(stdout) == {"series": "malicious", "x": T0 / 1000 + 15, "y": 1}


def test_ingest_and_backfill(work, logs, logweir, drain):
    drain("ingest-access --logs @logs/log_tag=access --sink access")
    drain("ingest-client --logs @logs/log_tag=client --sink client --on-error fail")
    for command in (
        "popular --source access",
        f"latency {TOPIC_ARGS}",
        "malicious --source access --model @model",
    ):
        logweir(
            f"backfill-{command} --broker @topics --results @results {TIME_RANGE_ARGS}"
        )
    assert_dashboard_populated(work)
    logweir(f"dashboard --store @results --output @answers {TIME_RANGE_ARGS}")
    logweir("rollups --store @results --output @rollups")
    logweir("history --store @results --output @history")
    for output_dir in ("answers", "history"):
        responses = [
            json.loads(path.read_text())
            for path in Path(work.path, output_dir).rglob("part-*")
        ]
        assert sorted(map(sorted, responses)) == [
            ["avg", "max", "min"],
            ["cart", "default"],
            ["malicious"],
        ]
    assert work.spark.read.parquet(f"{work.path}/rollups").count() == 6


def test_detects_outage_in_restored_results(work, logweir):
    write_lines(
        work / "table", "dump.txt", ["2024-01-10 | 2024-01-10 00:00:00.000000+0000 | 1"]
    )
    write_lines(
        work / "json",
        "dump.json",
        [json.dumps({"date": "2024-01-10", "timestamp": T0 + 45_000})],
    )
    logweir("import-dump --dump @table --store @results --output @imported")
    logweir("load-rows --dump @json --store @results --output @loaded")
    assert f"|malicious|{T0 + 15_000}|{T0 + 30_000}|2|" in logweir(
        "outages --store @results"
    ).replace(" ", "")


def test_deduplicate_and_validate_topic(work, events, logweir, drain):
    write_lines(work / "topics", "access/again", read_payloads(work, "access"))
    drain("dedupe --source access --sink distinct")
    drain("follow --source distinct --rows 1")
    report = logweir(
        "validate --broker @topics --source distinct --record access --output @checked"
    )
    assert "|referer|wrong_type|200|" in report.replace(" ", "")


def test_deploy_from_log_files(work, logs, logweir):
    logweir(
        "deploy-logs --logs @logs --output @events --model @model --store @results --checkpoint @at --mode drain"
    )
    assert_dashboard_populated(work)


def test_deploy_from_envelopes(work, logs, drain):
    drain("ship --logs @logs --access-topic raw --client-topic raw")
    # Simulate a truncated envelope.
    write_lines(work / "topics", "raw/damaged", ['{"tags": ["access"], "mess'])
    drain(
        "deploy-envelopes --source raw --output @events --model @model --store @results"
    )
    assert_dashboard_populated(work)
    assert read_payloads(work, "envelopes-unrouted") == ['{"tags": ["access"], "mess']
    assert [
        json.loads(payload)["message"]
        for payload in read_payloads(work, "access-cleaned-rejected")
    ] == ["junk"]


def test_malformed_envelopes_are_sent_to_dead_letter_topics(work, drain):
    # A synthetic envelope and a truncated copy of it.
    envelope = json.dumps(
        {"@version": "1", "tags": ["access"], "message": ACCESS_LINES[0]}
    )
    write_lines(work / "topics", "raw/part", [envelope, envelope[:-1]])
    drain(f"route --source raw {TOPIC_ARGS}")
    drain("relay --source raw --sink relayed")
    drain("parse-access --source raw --sink split --untyped")
    assert read_payloads(work, "raw-unrouted") == [envelope[:-1]]
    for topic, field, value in (
        ("relayed", "version", "1"),
        ("split", "httpCode", "200"),
    ):
        assert [
            json.loads(payload)[field] for payload in read_payloads(work, topic)
        ] == [value]
        assert [
            json.loads(payload)["damaged_record"]
            for payload in read_payloads(work, f"{topic}-rejected")
        ] == [envelope[:-1]]


def test_model_lifecycle(work, events, logweir, drain):
    logweir("label --dump @topics/access --output @labelled", *TRUSTED_AGENT_ARGS)
    assert "accuracy=" in logweir(
        "train-tree --samples @labelled/samples --model @tree --max-depth 3"
    )
    assert "accuracy=" in logweir(
        "train-tree --samples @labelled/samples --model @tree --unlimited-depth"
    )
    assert "accuracy=" in logweir(
        "train-bayes --samples @labelled/samples --model @bayes"
    )
    logweir("prune --samples @labelled/samples --model @tree --output @pruned")
    assert "baseline_accuracy" in logweir(
        "evaluate --samples @labelled/samples --model @pruned"
    )
    drain("score-bayes --source access --model @bayes --output @scores")
    deploy_command = "deploy-model --source access --dump @topics/access --output @cycle --store @results"
    assert (
        "accuracy="
        in drain(deploy_command, *TRUSTED_AGENT_ARGS)
        == drain(deploy_command, *TRUSTED_AGENT_ARGS)
    )
    assert len((work / "cycle" / "model").names()) == 1
    assert (
        work.spark.read.parquet(f"{work.path}/scores").filter("malicious = 1").count()
        == 100
    )
    assert rows(
        ResultTables.under(work / "results").malicious.read(), "requests", "flagged"
    ) == [(200, 100)]


def test_pmml_round_trip(work, logweir):
    Path(work.path, "tree.pmml").write_text(tree_to_pmml(SMALL_TREE))
    logweir("import-pmml --file @tree.pmml --model @model")
    assert logweir("export-pmml --model @model").strip() == tree_to_pmml(SMALL_TREE)


@pytest.mark.parametrize(
    ("line", "expected_rows"),
    [
        ("decode --source client --log client", 199),
        ("archive --source access", 200),
        ("popular-corrected --source access", 1),
        ("popular-sliding --source access", 4),
        ("visitors --source access", 1),
        ("heavy-paths --source access", 1),
        (f"latency-by-start {TOPIC_ARGS}", 1),
        (f"latency-bounded {TOPIC_ARGS}", 1),
        (
            f"pairs {TOPIC_ARGS} --max-gap-ms 9 --hot-access-id 1 --hot-client-id 2 --hot-client-id 3",
            10,
        ),
        (f"unanswered {TOPIC_ARGS} --trusted-agent", 1),
        ("bursts --source access --model @model", 1),
        ("retrain --source access --model @model --trusted-agent", 1),
    ],
)
def test_streaming_command_row_counts(work, events, drain, line, expected_rows):
    line, needs_agent, _ = line.partition(" --trusted-agent")
    drain(f"{line} --output @output", *(TRUSTED_AGENT_ARGS if needs_agent else []))
    assert (
        work.spark.read.parquet(f"{work.path}/output", recursiveFileLookup=True).count()
        == expected_rows
    )


def test_built_in_queries(data_dir, logweir):
    recording_args = ["--recording", str(data_dir / "sf0.001")]
    assert "site_section" in logweir(
        "query --name popular_pages --output @saved", *recording_args
    )
    with pytest.raises(SystemExit, match="popular_pages"):
        logweir("query --name unknown", *recording_args)

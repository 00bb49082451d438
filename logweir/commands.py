"""CLI commands. Each connects a job to the sources and sinks specified by its options."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, inline, lit, regexp_replace

from logweir.detection import upkeep
from logweir.detection.bayes import NaiveBayes
from logweir.detection.evaluation import confusion_matrix
from logweir.detection.features import FEATURE_SOURCES
from logweir.detection.growing import MAX_DEPTH
from logweir.detection.growing import train_tree as train_exact_tree
from logweir.detection.labels import SEED
from logweir.detection.mllib import train_binned_tree
from logweir.detection.pmml import tree_from_pmml, tree_to_pmml
from logweir.detection.scoring import predict
from logweir.detection.tree import Tree
from logweir.detection.tree_table import load_tree
from logweir.functions.text import squeeze_spaces
from logweir.functions.times import HOUR_MS, WINDOW_MS
from logweir.jobs import (
    deployments,
    detection,
    ingestion,
    maintenance,
    popularity,
    retraining,
    training,
)
from logweir.jobs import latency as matching
from logweir.operators import series as charts
from logweir.operators.bounded_latency import MAX_GAP_MS
from logweir.operators.latency import PLACEHOLDER_IDS
from logweir.operators.monitoring import find_result_outages
from logweir.operators.parsing import ACCESS_TAG, CLIENT_TAG, OnError
from logweir.operators.popularity import popular_rollups
from logweir.operators.records import json_object
from logweir.operators.routing import UNROUTED
from logweir.plans import catalogue
from logweir.schemas import ACCESS, CLIENT, only
from logweir.sources import topics
from logweir.sources.logfiles import read_collected_logs, read_log_lines
from logweir.sources.results import ResultTable, ResultTables
from logweir.sources.topics import Broker, read_envelopes, read_json_topic
from logweir.sources.versions import save_table
from logweir.storage import Folder
from logweir.streaming.runs import Run
from logweir.streaming.sinks import ParquetSink, console_sink

LogType = Literal["access", "client"]
ChartType = Literal["popular", "latency", "malicious"]

COMMANDS: dict[str, Callable] = {}

OPTION_HELP = {
    "access_topic": "topic of the web server's log",
    "arrays": "the training set's files each hold one JSON array, not JSON lines",
    "binned": "use MLlib's trainer, which tries fewer thresholds",
    "broker": "kafka://host:port, or a folder with one subfolder per topic",
    "broker_option": "option for the topic source and sink; may be repeated",
    "chart": "which result table",
    "checkpoint": "folder in which the job keeps its position and state",
    "client_topic": "topic of the client program's log",
    "delay_ms": "how much disorder in event time is tolerated",
    "dump": "folder of the dump's text files",
    "end_ms": "last window end, in epoch milliseconds",
    "file": "path of the PMML file",
    "host": "server that the files come from",
    "hot_access_id": "a request id that is frequent in the server's log; may be repeated",
    "hot_client_id": "a request id that is frequent in the client's log; may be repeated",
    "interval_ms": "time between the micro-batches of a live run",
    "json_dump": "folder of dumped JSON rows",
    "lines": "Parquet table of log lines, with log_tag and line_text",
    "log": "which log",
    "logs": "folder of log files",
    "max_depth": "most levels below the tree's root",
    "max_gap_ms": "longest time between a request and its client event",
    "mode": "run for ever, stop when caught up, or also close all open windows then",
    "model": "folder of the model",
    "name": "name of the query",
    "numbered": "each line starts with its number and a tab",
    "on_error": "what to do with unreadable lines",
    "output": "folder to write to",
    "partitions": "number of partitions of the sink",
    "pattern": "regular expression that the repair replaces; without it, runs of spaces are squeezed",
    "quarantine": "folder of the quarantined lines",
    "record": "what the topic should hold",
    "recording": "folder of Parquet tables",
    "replacement": "what the pattern's matches are replaced with",
    "results": "folder of the three result tables",
    "retention_ms": "forget events after this much event time",
    "rows": "how many rows to print",
    "samples": "folder of the training set",
    "seed": "seed of the random choices",
    "sink": "topic to write",
    "source": "topic to read",
    "start_ms": "first window end, in epoch milliseconds",
    "store": "cassandra://host[,host], or the folder of the three result tables",
    "store_password": "the user's password; safer in the environment variable LOGWEIR_STORE_PASSWORD",
    "store_port": "port of the Cassandra hosts",
    "store_user": "user to sign in to Cassandra as",
    "threshold": "flag requests whose probability is above this",
    "trusted_agent": "user agent of the site's own client program",
    "unlimited_depth": "split until every leaf is pure, whatever --max-depth says",
    "untyped": "leave every field as text",
    "value": "which count the malicious series shows",
    "window_ms": "length of a window",
    "zone": "time zone of the client's clock",
}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def ship(
    run: Run, broker: Broker, logs: Folder, access_topic: str, client_topic: str
) -> None:
    """Wrap collected log lines in envelopes and publish them to the raw topic for their log type."""
    routes = {ACCESS_TAG: access_topic, CLIENT_TAG: client_topic}
    ingestion.route_envelopes(run, read_collected_logs(logs), broker, routes)


@command
def route(
    run: Run, broker: Broker, source: str, access_topic: str, client_topic: str
) -> None:
    """Route envelopes to topics by log type. Unmatched envelopes go to <source>-unrouted."""
    routes = {
        ACCESS_TAG: access_topic,
        CLIENT_TAG: client_topic,
        UNROUTED: f"{source}-{UNROUTED}",
    }
    ingestion.route_envelopes(run, read_envelopes(broker, source), broker, routes)


@command
def relay(
    run: Run, broker: Broker, source: str, sink: str, partitions: int = 3
) -> None:
    """Copy envelopes to another topic with normalized field names, distributed across its partitions."""
    ingestion.relay_envelopes(run, broker.read(source), broker, sink, partitions)


@command
def ingest_access(
    run: Run,
    broker: Broker,
    logs: Folder,
    sink: str,
    host: str | None = None,
    on_error: OnError = "quarantine",
) -> None:
    """Parse web-server log files and publish the events."""
    ingestion.ingest_access_log(
        run, read_log_lines(logs, ACCESS_TAG, host), broker, sink, on_error
    )


@command
def ingest_client(
    run: Run,
    broker: Broker,
    logs: Folder,
    sink: str,
    host: str | None = None,
    zone: str = "UTC",
    on_error: OnError = "quarantine",
) -> None:
    """Parse client log files and publish the events."""
    ingestion.ingest_client_log(
        run, read_log_lines(logs, CLIENT_TAG, host), broker, sink, zone, on_error
    )


@command
def parse_access(
    run: Run,
    broker: Broker,
    source: str,
    sink: str,
    untyped: bool = False,
    on_error: OnError = "quarantine",
) -> None:
    """Parse a topic of raw access envelopes by field position."""
    ingestion.access_parser_job(
        run, read_envelopes(broker, source), broker, sink, not untyped, on_error
    )


@command
def parse_client(
    run: Run,
    broker: Broker,
    source: str,
    sink: str,
    zone: str = "UTC",
    on_error: OnError = "quarantine",
) -> None:
    """Parse a topic of raw client envelopes by field position."""
    ingestion.client_parser_job(
        run, read_envelopes(broker, source), broker, sink, zone, on_error
    )


@command
def decode(run: Run, broker: Broker, source: str, log: LogType, output: Folder) -> None:
    """Decode events from a topic into a typed Parquet table."""
    ingestion.decode_topic(
        run, broker.read(source), ingestion.TOPIC_RECORDS[log], output
    )


@command
def validate(
    broker: Broker,
    source: str,
    record: Literal["access", "client", "raw"],
    output: Folder,
) -> None:
    """Write a topic's valid and invalid records separately, and print the count of each violation."""
    validated = ingestion.validate_topics(
        broker.read(source, streaming=False).withColumn("topic", lit(record)), output
    )
    violations = validated.filter("verdict = 'invalid'").select(inline("violations"))
    topics.preview(
        violations.groupBy(*violations.columns).count().orderBy(desc("count")), 50
    )


@command
def dedupe(
    run: Run, broker: Broker, source: str, sink: str, retention_ms: int | None = None
) -> None:
    """Deduplicate access events and publish them to the sink topic."""
    ingestion.dedupe_access(run, _access(broker, source), broker, sink, retention_ms)


@command
def archive(run: Run, broker: Broker, source: str, output: Folder) -> None:
    """Archive access events in a table partitioned by event hour."""
    ingestion.archive_access(run, _access(broker, source), output)


@command
def popular(
    run: Run,
    broker: Broker,
    source: str,
    tables: ResultTables,
    window_ms: int = WINDOW_MS,
) -> None:
    """Write request counts per site section and window to the popularity table."""
    popularity.popular_pages_job(
        run, _access(broker, source, "ts_ms", "url_path"), tables.popular, window_ms
    )


@command
def popular_corrected(run: Run, broker: Broker, source: str, output: Folder) -> None:
    """Upsert popularity counts, including late-arriving requests with no lateness limit."""
    table = ResultTable(output, popularity.CORRECTED_POPULAR)
    popularity.upsert_popular_pages(
        run, _access(broker, source, "ts_ms", "url_path"), table
    )


@command
def popular_sliding(run: Run, broker: Broker, source: str, output: Folder) -> None:
    """Append request counts per section over a one-minute window that slides every 15 seconds."""
    popularity.sliding_popular_pages(
        run, _access(broker, source, "ts_ms", "url_path"), ParquetSink(output)
    )


@command
def visitors(
    run: Run, broker: Broker, source: str, output: Folder, window_ms: int = WINDOW_MS
) -> None:
    """Append the request count and approximate distinct visitor count per window."""
    popularity.count_visitors(
        run, _access(broker, source, "ts_ms", "ip"), ParquetSink(output), window_ms
    )


@command
def heavy_paths(run: Run, broker: Broker, source: str, output: Folder) -> None:
    """Maintain a compact summary of the most requested paths (heavy hitters)."""
    popularity.track_heavy_paths(run, _access(broker, source, "url_path"), output)


@command
def latency(
    run: Run,
    broker: Broker,
    access_topic: str,
    client_topic: str,
    tables: ResultTables,
    window_ms: int = WINDOW_MS,
) -> None:
    """Write minimum, maximum and mean latency per window to the latency table."""
    matching.latency_job(
        run,
        *_register_log_tables(broker, access_topic, client_topic),
        tables.latency,
        window_ms,
    )


@command
def latency_by_start(
    run: Run, broker: Broker, access_topic: str, client_topic: str, output: Folder
) -> None:
    """Print and append latency (server time minus client time) per window, keyed by window start."""
    matching.latency_by_start_job(
        run, *_register_log_tables(broker, access_topic, client_topic), output
    )


@command
def latency_bounded(
    run: Run,
    broker: Broker,
    access_topic: str,
    client_topic: str,
    output: Folder,
    max_gap_ms: int = MAX_GAP_MS,
) -> None:
    """Aggregate latency per window with bounded streaming state."""
    table = ResultTable(output, matching.BOUNDED_LATENCY)
    matching.bounded_latency_job(
        run,
        *_register_log_tables(broker, access_topic, client_topic),
        table,
        max_gap_ms,
    )


@command
def pairs(
    run: Run,
    broker: Broker,
    access_topic: str,
    client_topic: str,
    output: Folder,
    max_gap_ms: int | None = None,
    hot_access_id: Sequence[str] = (),
    hot_client_id: Sequence[str] = (),
) -> None:
    """Append the timestamp and latency of every matched request.

    Hot ids are spread across tasks to reduce skew. Restarts from a checkpoint reuse the hot ids from its first run.
    """
    logs = _register_log_tables(broker, access_topic, client_topic)
    hot_ids = ([*PLACEHOLDER_IDS, *hot_access_id], hot_client_id)
    matching.write_pairs(run, *logs, ParquetSink(output), max_gap_ms, (), *hot_ids)


@command
def unanswered(
    run: Run,
    broker: Broker,
    access_topic: str,
    client_topic: str,
    output: Folder,
    trusted_agent: str,
    max_gap_ms: int = MAX_GAP_MS,
) -> None:
    """Append requests from the trusted user agent that have no matching response in the client log."""
    access = _access(broker, access_topic)
    client = read_json_topic(broker, client_topic, CLIENT)
    matching.report_unmatched_requests(
        run, access, client, output, trusted_agent, max_gap_ms
    )


@command
def malicious(
    run: Run,
    broker: Broker,
    source: str,
    model: Folder,
    tables: ResultTables,
    threshold: float = 0.5,
    window_ms: int = WINDOW_MS,
) -> None:
    """Score requests with a decision tree and write counts per window to the malicious table."""
    access = _access(broker, source, *FEATURE_SOURCES)
    detection.malicious_access_job(
        run, access, load_tree(model), tables.malicious, threshold, size_ms=window_ms
    )


@command
def bursts(
    run: Run, broker: Broker, source: str, model: Folder, output: Folder
) -> None:
    """Append an alert for each burst of flagged requests from a single IP address."""
    access = _access(broker, source, "ip", *FEATURE_SOURCES)
    detection.alert_on_bursts(run, access, load_tree(model), ParquetSink(output))


@command
def score_bayes(
    run: Run, broker: Broker, source: str, model: Folder, output: Folder
) -> None:
    """Score requests with a naive Bayes model and append the predictions."""
    passthrough_cols = ["ip", "request_id", "ts_ms"]
    detection.score_with_bayes(
        run,
        _access(broker, source),
        NaiveBayes.load(model),
        ParquetSink(output),
        passthrough_cols,
    )


@command
def retrain(
    run: Run,
    broker: Broker,
    source: str,
    model: Folder,
    output: Folder,
    trusted_agent: str,
    seed: int = SEED,
) -> None:
    """Count flagged requests, starting from a saved decision tree and retraining it on recent traffic."""
    table = ResultTable(output, retraining.RETRAINED_COUNTS)
    retraining.score_and_retrain(
        run, _access(broker, source), Tree.load(model), table, trusted_agent, seed=seed
    )


@command
def deploy_logs(
    run: Run,
    logs: Folder,
    output: Folder,
    model: Folder,
    tables: ResultTables,
    zone: str = "UTC",
) -> None:
    """Run the full pipeline from collected log files to the three result tables, saving parsed events to <output>."""
    deployments.logs_to_results(
        run, read_collected_logs(logs), output, load_tree(model), tables, zone
    )


@command
def deploy_envelopes(
    run: Run,
    broker: Broker,
    source: str,
    output: Folder,
    model: Folder,
    tables: ResultTables,
    zone: str = "UTC",
) -> None:
    """Run the full pipeline from a raw envelope topic to the three result tables, saving parsed events to <output>."""
    envelopes = read_envelopes(broker, source)
    deployments.run_envelope_pipeline(
        run, envelopes, output, broker, load_tree(model), tables, zone
    )


@command
def deploy_model(
    run: Run,
    broker: Broker,
    source: str,
    dump: Folder,
    output: Folder,
    tables: ResultTables,
    trusted_agent: str,
    seed: int = SEED,
) -> None:
    """Label an event dump, train a decision tree on it, and score the stream with that tree."""
    access = _access(broker, source, *FEATURE_SOURCES)
    print(
        deployments.dump_to_live_scores(
            run, dump, access, output, tables.malicious, trusted_agent, seed
        )
    )


@command
def label(
    dump: Folder,
    output: Folder,
    trusted_agent: str,
    seed: int = SEED,
    numbered: bool = False,
) -> None:
    """Label a dump of the access topic and write the training set to <output>/samples."""
    training.label_event_dump(dump, output, trusted_agent, seed, numbered)


@command
def train_tree(
    samples: Folder,
    model: Folder,
    seed: int = SEED,
    max_depth: int = MAX_DEPTH,
    unlimited_depth: bool = False,
    binned: bool = False,
    arrays: bool = False,
) -> None:
    """Train and save a decision tree, and print its metrics on a 10 percent holdout set."""
    if binned and unlimited_depth:
        raise SystemExit("MLlib's trainer needs a depth limit")
    fit = partial(
        train_binned_tree if binned else train_exact_tree,
        max_depth=None if unlimited_depth else max_depth,
    )
    print(
        training.train_tree_job(
            training.load_samples(samples, arrays), model, seed, fit
        ).evaluation
    )


@command
def train_bayes(
    samples: Folder, model: Folder, seed: int = SEED, arrays: bool = False
) -> None:
    """Train and save a categorical naive Bayes model, and print its metrics on a 10 percent holdout set."""
    print(
        training.train_bayes_job(
            training.load_samples(samples, arrays), model, seed
        ).evaluation
    )


@command
def evaluate(samples: Folder, model: Folder, arrays: bool = False) -> None:
    """Print a decision tree's accuracy and confusion matrix on a labelled dataset."""
    topics.preview(
        confusion_matrix(
            predict(training.load_samples(samples, arrays), load_tree(model))
        )
    )


@command
def prune(samples: Folder, model: Folder, output: Folder, arrays: bool = False) -> None:
    """Prune a decision tree without reducing its accuracy on a labelled dataset, and save the result."""
    _, pruned = upkeep.prune(training.load_samples(samples, arrays), Tree.load(model))
    pruned.save(output)


@command
def import_pmml(file: Folder, model: Folder) -> None:
    """Import a decision tree from a PMML file and save it as a model."""
    tree_from_pmml(file.read_text()).save(model)


@command
def export_pmml(model: Folder) -> None:
    """Print a decision tree as PMML."""
    print(tree_to_pmml(Tree.load(model)))


@command
def import_dump(
    dump: Folder, tables: ResultTables, output: Folder, numbered: bool = False
) -> None:
    """Load pipe-delimited table dumps into the malicious table."""
    maintenance.import_result_dump(dump, tables.malicious, output, numbered)


@command
def load_rows(
    dump: Folder, tables: ResultTables, output: Folder, numbered: bool = False
) -> None:
    """Load JSON result rows into the malicious table."""
    maintenance.load_result_rows(dump, tables.malicious, output, numbered)


@command
def restore(
    results: Folder,
    dump: Folder,
    json_dump: Folder,
    tables: ResultTables,
    output: Folder,
    numbered: bool = False,
) -> None:
    """Create any missing tables in the store and restore data from saved result tables and dumps."""
    saved_results = (table.read() for table in ResultTables.under(results))
    maintenance.restore_results(
        tables, saved_results, dump, json_dump, output, numbered
    )


@command
def quarantine(lines: Folder, quarantine: Folder) -> None:
    """Quarantine malformed log lines from a Parquet table, recording the rejection reason."""
    ingestion.quarantine_lines(lines.spark.read.parquet(lines.path), quarantine)


@command
def replay(
    quarantine: Folder,
    broker: Broker,
    access_topic: str,
    client_topic: str,
    pattern: str | None = None,
    replacement: str | None = None,
    zone: str = "UTC",
) -> None:
    """Repair and reparse quarantined lines, publishing valid events and leaving the rest in quarantine."""
    repair = (
        partial(regexp_replace, pattern=pattern, replacement=replacement or "")
        if pattern
        else squeeze_spaces
    )
    ingestion.replay_quarantine(
        quarantine, broker, access_topic, client_topic, repair, zone
    )


@command
def backfill_popular(
    broker: Broker, source: str, results: Folder, start_ms: int, end_ms: int
) -> None:
    """Backfill a time range of the popularity table from a topic."""
    access = _access(broker, source, "ts_ms", "url_path", streaming=False)
    maintenance.backfill_popular(
        access, ResultTables.under(results).popular, start_ms, end_ms
    )


@command
def backfill_latency(
    broker: Broker,
    access_topic: str,
    client_topic: str,
    results: Folder,
    start_ms: int,
    end_ms: int,
) -> None:
    """Backfill a time range of the latency table from the access and client topics."""
    logs = _register_log_tables(broker, access_topic, client_topic, streaming=False)
    maintenance.backfill_latency(
        *logs, ResultTables.under(results).latency, start_ms, end_ms
    )


@command
def backfill_malicious(
    broker: Broker,
    source: str,
    model: Folder,
    results: Folder,
    start_ms: int,
    end_ms: int,
) -> None:
    """Backfill a time range of the malicious table by rescoring requests from a topic."""
    access = _access(broker, source, *FEATURE_SOURCES, streaming=False)
    maintenance.backfill_malicious(
        access,
        load_tree(model),
        ResultTables.under(results).malicious,
        start_ms,
        end_ms,
    )


@command
def series(
    tables: ResultTables,
    chart: ChartType,
    start_ms: int,
    end_ms: int,
    value: Literal["requests", "flagged"] = "requests",
) -> None:
    """Print a chart's data points for a time range as JSON lines, ordered by time within each series."""
    build_series = {
        "popular": charts.popular_series,
        "latency": charts.latency_series,
        "malicious": partial(charts.malicious_series, value=value),
    }[chart]
    points = build_series(
        getattr(tables, chart).read(start_ms, end_ms), start_ms, end_ms
    )
    for (point,) in points.select(json_object(*points.columns)).toLocalIterator():
        print(point)


@command
def dashboard(tables: ResultTables, start_ms: int, end_ms: int, output: Folder) -> None:
    """Write each chart's data for a time range as a JSON object mapping series names to data points."""
    maintenance.publish_chart_answers(
        (table.read(start_ms, end_ms) for table in tables), output, [(start_ms, end_ms)]
    )


@command
def history(tables: ResultTables, output: Folder) -> None:
    """Write each chart's data as JSON for every hour that has results."""
    maintenance.publish_chart_answers(
        (table.read() for table in tables), output, period_ms=HOUR_MS
    )


@command
def rollups(tables: ResultTables, output: Folder) -> None:
    """Write popularity counts rolled up by minute, hour and day."""
    save_table(popular_rollups(tables.popular.read()), output, "grain")


@command
def outages(tables: ResultTables, rows: int = 20) -> None:
    """Print the longest gaps (consecutive missing windows) in the result tables."""
    gaps = find_result_outages(
        {name: table.read() for name, table in tables._asdict().items()}
    )
    topics.preview(gaps.orderBy(desc("missing_windows")), rows)


@command
def preview(broker: Broker, source: str, rows: int = 20) -> None:
    """Print records from a topic."""
    topics.preview(broker.read(source, streaming=False), rows)


@command
def follow(run: Run, broker: Broker, source: str, rows: int = 20) -> None:
    """Print records from a topic as they arrive."""
    run.start("follow", broker.read(source), console_sink(rows))


@command
def show(tables: ResultTables, chart: ChartType, rows: int = 20) -> None:
    """Print rows from a result table."""
    topics.preview(getattr(tables, chart).read(), rows)


@command
def query(
    spark: SparkSession,
    name: str,
    recording: str,
    output: Folder | None = None,
    rows: int = 20,
) -> None:
    """Run a predefined query on recorded Parquet tables and print the result, optionally saving it."""
    queries = catalogue()
    if name not in queries:
        raise SystemExit(
            f"there is no query {name!r}; choose from: {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, recording)
    topics.preview(result if output is None else save_table(result, output), rows)


def _access(
    broker: Broker, topic: str, *fields: str, streaming: bool = True
) -> DataFrame:
    return read_json_topic(
        broker, topic, only(ACCESS, fields) if fields else ACCESS, streaming
    )


def _register_log_tables(
    broker: Broker, access_topic: str, client_topic: str, streaming: bool = True
) -> tuple[DataFrame, DataFrame]:
    fields = ("request_id", "ts_ms")
    return (
        topics.register_json_table(
            "access_log", broker.read(access_topic, streaming), only(ACCESS, fields)
        ),
        topics.register_json_table(
            "client_log", broker.read(client_topic, streaming), only(CLIENT, fields)
        ),
    )

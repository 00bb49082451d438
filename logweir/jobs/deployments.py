"""End-to-end pipelines that run both parsers and the three dashboard analytics jobs in one application."""

from pyspark.sql import DataFrame

from logweir.detection.evaluation import Evaluation
from logweir.detection.labels import SEED
from logweir.detection.tree_table import AnyTree, load_tree
from logweir.jobs import ingestion
from logweir.jobs.detection import malicious_access_job
from logweir.jobs.latency import latency_job
from logweir.jobs.popularity import popular_pages_job
from logweir.jobs.training import label_event_dump, load_evaluation, train_tree_job
from logweir.operators import parsing
from logweir.operators.parsing import ACCESS_TAG, CLIENT_TAG
from logweir.operators.routing import route_by_tag
from logweir.schemas import ACCESS, CLIENT
from logweir.sources.results import ResultStore, ResultTables
from logweir.sources.topics import Broker
from logweir.storage import Folder
from logweir.streaming.runs import Run
from logweir.streaming.sinks import ParquetSink


def logs_to_results(
    run: Run,
    envelopes: DataFrame,
    events_dir: Folder,
    tree: AnyTree,
    tables: ResultTables,
    zone: str = "UTC",
) -> None:
    """Parse logs by layout into ``events_dir/access`` and ``events_dir/client``, and run the analytics jobs on them.

    Both tables store malformed lines in the ``outcome=rejected`` partition.
    """
    access = parsing.parse_access_log(route_by_tag(envelopes, ACCESS_TAG))
    client = parsing.parse_client_log(route_by_tag(envelopes, CLIENT_TAG), zone=zone)
    _start_analytics_jobs(
        run, *_store_parsed_logs(run, access, client, events_dir), tree, tables
    )


def run_envelope_pipeline(
    run: Run,
    envelopes: DataFrame,
    events_dir: Folder,
    broker: Broker,
    tree: AnyTree,
    tables: ResultTables,
    zone: str = "UTC",
) -> None:
    """The same with parsing by position, which also fills the topics ``access-cleaned`` and ``client-cleaned``.

    Envelopes that are damaged, or belong to neither log, go to the topic ``envelopes-unrouted``.
    """
    ingestion.publish_unrouted(
        run, envelopes, broker, "envelopes-unrouted", [ACCESS_TAG, CLIENT_TAG]
    )
    access_sink, client_sink = _store_parsed_logs(
        run,
        parsing.parse_access_positional(route_by_tag(envelopes, ACCESS_TAG)),
        parsing.parse_client_positional(route_by_tag(envelopes, CLIENT_TAG), zone=zone),
        events_dir,
    )
    ingestion.publish_parsed(
        run, access_sink.stream(), ACCESS, broker, "access-cleaned"
    )
    ingestion.publish_parsed(
        run, client_sink.stream(), CLIENT, broker, "client-cleaned"
    )
    _start_analytics_jobs(run, access_sink, client_sink, tree, tables)


def dump_to_live_scores(
    run: Run,
    dump: Folder,
    access: DataFrame,
    output: Folder,
    table: ResultStore,
    trusted_agent: str,
    seed: int = SEED,
    numbered: bool = False,
) -> Evaluation:
    """Label a dump, train and save a tree under ``output``, and count the requests it flags in the stream.

    Returns the tree's evaluation on the held-out rows. A resumed run reuses the saved model.
    As in training, only requests with all features are scored.
    """
    model_dir = output / "model"
    if load_evaluation(model_dir) is None:
        train_tree_job(
            label_event_dump(dump, output, trusted_agent, seed, numbered),
            model_dir,
            seed,
        )
    malicious_access_job(run, access, load_tree(model_dir), table, complete_only=True)
    return load_evaluation(model_dir)


def _store_parsed_logs(
    run: Run, access: DataFrame, client: DataFrame, events_dir: Folder
) -> tuple[ParquetSink, ParquetSink]:
    """Write both logs to Parquet, so lines are parsed once and each downstream job reads only the columns it needs."""
    access_sink = ingestion.store_parsed(
        run, "parse-access", access, ACCESS, events_dir / "access"
    )
    client_sink = ingestion.store_parsed(
        run, "parse-client", client, CLIENT, events_dir / "client"
    )
    run.settle("parse-access", "parse-client")
    return access_sink, client_sink


def _start_analytics_jobs(
    run: Run,
    access_sink: ParquetSink,
    client_sink: ParquetSink,
    tree: AnyTree,
    tables: ResultTables,
) -> None:
    access, client = (
        sink.stream().filter("outcome = 'parsed'")
        for sink in (access_sink, client_sink)
    )
    latency_job(run, access, client, tables.latency)
    malicious_access_job(run, access, tree, tables.malicious)
    popular_pages_job(run, access, tables.popular)

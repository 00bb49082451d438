"""Jobs that move records from log files to topics, and between topics.

Each takes a stream and starts one query in the run, named after its output topic. Malformed records go to
the dead-letter topic ``<output>-rejected``, with the reason and the raw text. ``ids`` names 64-bit input
columns that are passed through, so that a record can be traced to its source.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
)

from logweir.functions.times import utc_date, utc_hour
from logweir.operators import parsing
from logweir.operators.frames import union_by_name
from logweir.operators.parsing import ACCESS_TAG, CLIENT_TAG, OnError
from logweir.operators.records import (
    validate_records,
    decode_records,
    encode_record,
    json_object,
)
from logweir.operators.routing import UNROUTED, assign_routes
from logweir.schemas import (
    ACCESS,
    ACCESS_TEXT,
    CLIENT,
    ENVELOPE,
    PLAIN_ENVELOPE,
    Record,
    columns,
    with_ids,
)
from logweir.sources.topics import Broker, write_json_topic
from logweir.sources.versions import VersionedFolder, save_table
from logweir.storage import Folder
from logweir.streaming.event_time import EVENT_TIME_LIMIT_MS, with_event_time
from logweir.streaming.runs import Run
from logweir.streaming.sinks import Batch, ParquetSink, batch_sink

TOPIC_RECORDS = {"access": ACCESS, "client": CLIENT, "raw": ENVELOPE}

# Columns retained for a rejected row, if present in the input.
_QUARANTINE_COLUMNS = ("message", "file_path", "host_name", "damaged_record")


def rejected(topic: str) -> str:
    """Return the name of a topic's dead-letter topic."""
    return f"{topic}-rejected"


def route_envelopes(
    run: Run,
    envelopes: DataFrame,
    broker: Broker,
    topics: Mapping[str, str],
    ids: Sequence[str] = (),
) -> None:
    """Publish each envelope to every topic that ``topics`` maps its tags to.

    The ``unrouted`` entry names a topic for envelopes with no matching tag. Without it they are skipped.
    """
    _publish_routes(
        run, "routes", assign_routes(envelopes, list(topics)), broker, topics, ids
    )


def publish_unrouted(
    run: Run, envelopes: DataFrame, broker: Broker, topic: str, tags: Sequence[str]
) -> None:
    """Publish envelopes that match none of the tags, and the raw text of corrupt ones, to a topic."""
    _publish_routes(
        run, topic, assign_routes(envelopes, tags), broker, {UNROUTED: topic}
    )


def _publish_routes(
    run: Run,
    name: str,
    routed: DataFrame,
    broker: Broker,
    topics: Mapping[str, str],
    ids: Sequence[str] = (),
) -> None:
    value = encode_record(with_ids(ENVELOPE, *ids))
    if "damaged_record" in routed.columns:
        value = coalesce("damaged_record", value)
    matched = routed.filter(col("route").isin(*topics)).replace(
        dict(topics), subset="route"
    )
    run.start(
        name,
        matched.select(col("route").alias("topic"), value.alias("value")),
        broker.sink(topics.values()),
    )


def ingest_access_log(
    run: Run,
    envelopes: DataFrame,
    broker: Broker,
    topic: str,
    on_error: OnError = "quarantine",
) -> None:
    """Parse access log lines by layout and publish the events."""
    publish_parsed(
        run,
        parsing.parse_access_log(envelopes, on_error=on_error),
        ACCESS,
        broker,
        topic,
    )


def ingest_client_log(
    run: Run,
    envelopes: DataFrame,
    broker: Broker,
    topic: str,
    zone: str = "UTC",
    on_error: OnError = "quarantine",
) -> None:
    """Parse client log lines by layout and publish the events."""
    parsed = parsing.parse_client_log(envelopes, zone=zone, on_error=on_error)
    publish_parsed(run, parsed, CLIENT, broker, topic)


def access_parser_job(
    run: Run,
    envelopes: DataFrame,
    broker: Broker,
    topic: str,
    typed: bool = True,
    on_error: OnError = "quarantine",
    ids: Sequence[str] = (),
) -> None:
    """Parse access log lines by field position and publish the events with typed or string fields."""
    parsed = parsing.parse_access_positional(envelopes, typed=typed, on_error=on_error)
    publish_parsed(run, parsed, ACCESS if typed else ACCESS_TEXT, broker, topic, ids)


def client_parser_job(
    run: Run,
    envelopes: DataFrame,
    broker: Broker,
    topic: str,
    zone: str = "UTC",
    on_error: OnError = "quarantine",
    ids: Sequence[str] = (),
) -> None:
    """Parse client log lines by field position and publish the events."""
    parsed = parsing.parse_client_positional(envelopes, zone=zone, on_error=on_error)
    publish_parsed(run, parsed, CLIENT, broker, topic, ids)


def relay_envelopes(
    run: Run,
    records: DataFrame,
    broker: Broker,
    topic: str,
    num_partitions: int = 3,
    ids: Sequence[str] = (),
) -> None:
    """Republish JSON envelopes without ``@`` in field names. Each task assigns topic partitions round-robin."""

    def write_round_robin(batch_df: DataFrame, batch: Batch) -> None:
        round_robin_index = pmod(
            monotonically_increasing_id() + batch.number, lit(num_partitions)
        )
        partition = when(col("topic") == topic, round_robin_index).otherwise(0)
        broker.write(batch_df.withColumn("partition", partition.cast("int")), batch)

    validation_cols = {
        "reason": when(~col("is_object"), "not_object"),
        "damaged_record": col("payload"),
    }
    validated = decode_records(records, ENVELOPE).withColumns(validation_cols)
    broker.declare([topic, rejected(topic)])
    run.start(
        topic,
        _to_topic_records(validated, PLAIN_ENVELOPE, topic, ids),
        batch_sink(write_round_robin),
    )


def store_parsed(
    run: Run, name: str, parsed: DataFrame, schema: Record, folder: Folder
) -> ParquetSink:
    """Write parser output to a partitioned table: events to ``outcome=parsed``, malformed lines to ``outcome=rejected``."""
    rows = parsed.selectExpr(
        *(f"IF(reason IS NULL, {field}, NULL) AS {field}" for field in columns(schema)),
        "reason",
        *(
            f"IF(reason IS NULL, NULL, {field}) AS {field}"
            for field in _QUARANTINE_COLUMNS
            if field in parsed.columns
        ),
        "IF(reason IS NULL, 'parsed', 'rejected') AS outcome",
    )
    sink = ParquetSink(folder, ["outcome"])
    run.start(name, rows, sink)
    return sink


def decode_topic(
    run: Run,
    records: DataFrame,
    schema: Record,
    folder: Folder,
    ids: Sequence[str] = (),
) -> ParquetSink:
    """Decode a JSON topic into a typed table. Malformed payloads go to the ``outcome=rejected`` partition."""
    rows = decode_records(records, schema).selectExpr(
        *ids,
        *columns(schema),
        "IF(is_object, NULL, payload) AS rejected_payload",
        "IF(is_object, 'decoded', 'rejected') AS outcome",
    )
    sink = ParquetSink(folder, ["outcome"])
    run.start("decode", rows, sink)
    return sink


def dedupe_access(
    run: Run,
    access: DataFrame,
    broker: Broker,
    topic: str,
    retention_ms: int | None = None,
) -> None:
    """Deduplicate timestamped events, publishing each as soon as it is first seen.

    State is kept indefinitely by default. With ``retention_ms``, it expires after that much event time and
    older arrivals are dropped.
    """
    events = access.select(*columns(ACCESS)).filter("ts_ms IS NOT NULL")
    if retention_ms is not None:
        events = with_event_time(
            run.timed(topic, events, EVENT_TIME_LIMIT_MS), delay_ms=retention_ms
        )
    # dropDuplicates would send all duplicates of an event to one task, while an aggregation combines them before
    # the shuffle. current_timestamp is fixed per micro-batch, and stays the same if the batch is retried.
    grouped = events.withColumn("seen", current_timestamp()).groupBy(*events.columns)
    new_events = grouped.agg((F.min("seen") == F.max("seen")).alias("is_new")).filter(
        "is_new"
    )
    write_json_topic(run, new_events, broker, topic, ACCESS, output_mode="update")


def archive_access(run: Run, access: DataFrame, folder: Folder) -> ParquetSink:
    """Append events, including late ones, to a table partitioned by UTC ``event_date`` and ``event_hour``.

    Events without a valid timestamp go to the null partition.
    """
    with_partition_cols = access.withColumns(
        {"event_date": utc_date(col("ts_ms")), "event_hour": utc_hour(col("ts_ms"))}
    )
    sink = ParquetSink(folder, ["event_date", "event_hour"])
    run.start("archive", with_partition_cols, sink)
    return sink


def validate_topics(
    records: DataFrame, output: Folder, schemas: Mapping[str, Record] = TOPIC_RECORDS
) -> DataFrame:
    """Write raw records with their ``violations`` to the partitions ``verdict=valid`` and ``verdict=invalid``."""
    status = when(size("violations") == 0, "valid").otherwise("invalid")
    return save_table(
        validate_records(records, schemas).withColumn("verdict", status),
        output,
        "verdict",
    )


def quarantine_lines(lines: DataFrame, quarantine: Folder) -> DataFrame:
    """Write stored log lines that the layout parsers reject to a quarantine table, with the ``reason``."""
    return save_table(
        parsing.validate_log_lines(lines).filter("reason IS NOT NULL"), quarantine
    )


def replay_quarantine(
    quarantine: Folder,
    broker: Broker,
    access_topic: str,
    client_topic: str,
    repair: Callable[[Column], Column],
    zone: str = "UTC",
) -> DataFrame:
    """Repair quarantined lines, publish those that now parse, and leave only the rest in quarantine, unmodified.

    Returns all previously quarantined lines with their event's ``topic`` and JSON ``value``, or nulls if still invalid.
    This result is saved before anything is published, and a rerun after a crash reuses it. Regardless of
    ``repair``, no line is lost, and folder-backed topics receive no duplicates.
    """
    spark = quarantine.spark
    versions = VersionedFolder(quarantine)
    replays = VersionedFolder(quarantine / "_replays")
    if (version := versions.latest()) is None:
        raise ValueError(f"{quarantine.path} holds no quarantine")
    lines = spark.read.parquet(versions.at(version).path)
    if not replays.at(version).exists():

        def repair_and_parse(
            tag: str,
            parse: Callable[[DataFrame], DataFrame],
            schema: Record,
            topic: str,
        ) -> DataFrame:
            parsed = parse(
                lines.filter(col("log_tag") == tag).withColumn(
                    "message", repair(col("line_text"))
                )
            )
            event = struct(
                lit(topic).alias("topic"), encode_record(schema).alias("value")
            )
            return parsed.withColumn(
                "event", when(col("reason").isNull(), event)
            ).select(*lines.columns, "event.*")

        reparsed = union_by_name(
            repair_and_parse(
                ACCESS_TAG, parsing.parse_access_log, ACCESS, access_topic
            ),
            repair_and_parse(
                CLIENT_TAG,
                lambda df: parsing.parse_client_log(df, zone=zone),
                CLIENT,
                client_topic,
            ),
            lines.filter(
                ~coalesce(col("log_tag").isin(ACCESS_TAG, CLIENT_TAG), lit(False))
            ),
        )
        replays.save(reparsed, number=version)
    result = spark.read.parquet(replays.at(version).path)
    batch = Batch(replays.folder.remember("_writer-id", uuid.uuid4().hex[:12]), version)
    broker.declare([access_topic, client_topic])
    broker.write(result.filter("topic IS NOT NULL").select("topic", "value"), batch)
    versions.save(
        result.filter("topic IS NULL").select(*lines.columns), number=version + 1
    )
    return result


def publish_parsed(
    run: Run,
    parsed: DataFrame,
    schema: Record,
    broker: Broker,
    topic: str,
    ids: Sequence[str] = (),
) -> None:
    """Publish parsed events, routing lines with a rejection ``reason`` to the dead-letter topic."""
    if "reason" in parsed.columns:
        run.start(
            topic,
            _to_topic_records(parsed, schema, topic, ids),
            broker.sink([topic, rejected(topic)]),
        )
    else:
        write_json_topic(run, parsed, broker, topic, with_ids(schema, *ids))


def _to_topic_records(
    parsed: DataFrame, schema: Record, topic: str, ids: Sequence[str]
) -> DataFrame:
    """Serialize valid rows for the output topic and invalid rows for its dead-letter topic, in a single pass."""
    is_valid = col("reason").isNull()
    error_payload = json_object(
        *ids,
        "reason",
        *(name for name in _QUARANTINE_COLUMNS if name in parsed.columns),
    )
    return parsed.select(
        when(is_valid, topic).otherwise(rejected(topic)).alias("topic"),
        when(is_valid, encode_record(with_ids(schema, *ids)))
        .otherwise(error_payload)
        .alias("value"),
    )

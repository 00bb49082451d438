"""Plans for reading, writing, validating and archiving JSON topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, inline, lit

from logweir.jobs import ingestion
from logweir.plans import sql
from logweir.plans.settings import HOURLY_CUTOFFS, MIDNIGHT
from logweir.schemas import (
    ACCESS,
    CLIENT,
    ENVELOPE,
    PLAIN_ENVELOPE,
    Record,
    columns,
    with_ids,
)
from logweir.sources import topics
from logweir.sources.replay import Replay
from logweir.sources.tables import DatasetReader
from logweir.sources.topics import FolderBroker
from logweir.storage import create_workspace
from logweir.streaming.runs import Run
from logweir.streaming.sinks import ParquetSink


def _decoded_sql(topic: str, record: Record, key: str = "record_id") -> str:
    return sql.decoded(
        f"(FROM topic_records WHERE topic = '{topic}')", "payload", key, record
    )


READ_JSON_TOPIC_SQL = f"SELECT * FROM {_decoded_sql('raw', ENVELOPE)}"


def read_json_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the raw topic's records into typed envelopes."""
    records = DatasetReader(spark, sf_dir).read("topic_records").filter("topic = 'raw'")
    return topics.parse_json_records(records, ENVELOPE, keep=["record_id"])


DECLARE_JSON_TABLE_SQL = f"""
    SELECT record_id, request_id AS user_server, ts_ms AS timestamp_server
    FROM {_decoded_sql("access", ACCESS)}"""


def declare_json_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the access topic as a table with column aliases and query it by name."""
    records = (
        DatasetReader(spark, sf_dir).read("topic_records").filter("topic = 'access'")
    )
    aliases = {"request_id": "user_server", "ts_ms": "timestamp_server"}
    topics.register_json_table(
        "access_topic", records, ACCESS, aliases, keep=["record_id"]
    )
    return spark.sql(
        "SELECT record_id, user_server, timestamp_server FROM access_topic"
    )


DECODE_ACCESS_TOPIC_SQL = f"SELECT * FROM {_decoded_sql('access', ACCESS)}"


def decode_access_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the access topic into typed events, tolerating missing values, type mismatches and corrupt records."""
    workspace = create_workspace(spark, "decode")
    records = (
        DatasetReader(spark, sf_dir).stream("topic_records").filter("topic = 'access'")
    )
    with Run(workspace / "checkpoint") as run:
        table = ingestion.decode_topic(
            run, records, ACCESS, workspace / "events", ["record_id"]
        )
    return (
        table.read().filter("outcome = 'decoded'").select("record_id", *columns(ACCESS))
    )


RESUME_CLIENT_TABLE_SQL = f"""
    SELECT record_id, if(epoch_us(arrived_at) < {MIDNIGHT}000, 1, 2) AS run_no, ts_ms AS timestamp_client,
        java_file, thread_name, log_level, request_id AS user_client, resource_path
    FROM {_decoded_sql("client", CLIENT, "record_id, arrived_at")}"""


def resume_client_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the client topic as a registered table in two runs, the second resuming from the checkpoint."""
    workspace = create_workspace(spark, "resume")
    replay = Replay(
        workspace,
        [MIDNIGHT],
        records=DatasetReader(spark, sf_dir)
        .read("topic_records")
        .filter("topic = 'client'"),
    )
    aliases = {"request_id": "user_client", "ts_ms": "timestamp_client"}
    sink = ParquetSink(workspace / "rows")
    table = topics.register_json_table(
        "client_topic", replay.stream("records"), CLIENT, aliases, ["record_id"]
    )
    for run_no, run in enumerate(replay, start=1):
        with run:
            run.start(
                "client-table",
                spark.sql("SELECT ? AS run_no, * FROM client_topic", [run_no]),
                sink,
            )
    return sink.read().select("record_id", "run_no", *table.columns[1:])


PUBLISH_ACCESS_TOPIC_SQL = f"SELECT {sql.ACCESS_COLUMNS} FROM access_events"


def publish_access_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish access events as JSON records with exactly-once semantics, then read them back."""
    return _publish(spark, sf_dir, "access", ACCESS)


WRITE_JSON_TOPIC_SQL = f"SELECT {sql.CLIENT_COLUMNS} FROM client_events"


def write_json_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish client events as JSON records, then read them back."""
    return _publish(spark, sf_dir, "client", CLIENT)


def relay_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Republish JSON envelopes across another topic's three partitions, stripping ``@`` from field names."""
    workspace = create_workspace(spark, "relay")
    broker = FolderBroker(workspace / "topics")
    records = (
        DatasetReader(spark, sf_dir).stream("topic_records").filter("topic = 'raw'")
    )
    with Run(workspace / "checkpoint") as run:
        ingestion.relay_envelopes(run, records, broker, "relayed", ids=["record_id"])
    relayed = broker.read("relayed", streaming=False).withColumnRenamed(
        "topic_partition", "out_partition"
    )
    envelopes = topics.parse_json_records(
        relayed, with_ids(PLAIN_ENVELOPE, "record_id"), keep=["out_partition"]
    )
    return envelopes.select("record_id", "out_partition", *columns(ENVELOPE))


DEDUPE_ACCESS_STREAM_SQL = (
    f"SELECT DISTINCT {sql.ACCESS_COLUMNS} FROM access_events WHERE ts_ms IS NOT NULL"
)


def dedupe_access_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the access stream so that redelivered events do not inflate counts or join results."""
    workspace = create_workspace(spark, "dedupe")
    broker = FolderBroker(workspace / "topics")
    with Run(workspace / "checkpoint") as run:
        ingestion.dedupe_access(
            run,
            DatasetReader(spark, sf_dir).stream("access_events"),
            broker,
            "access-distinct",
        )
    return topics.read_json_topic(broker, "access-distinct", ACCESS, streaming=False)


ARCHIVE_ACCESS_EVENTS_SQL = f"""
    SELECT {sql.date_of("ts_ms")} AS event_date, hour(epoch_ms(ts_ms))::INT AS event_hour, count(*) AS requests,
        coalesce(sum(body_bytes), 0)::BIGINT AS total_bytes, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
    FROM access_events WHERE ts_ms IS NOT NULL GROUP BY ALL"""


def archive_access_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally archive requests by event hour, including late arrivals, and return hourly statistics."""
    workspace = create_workspace(spark, "archive")
    replay = Replay(
        workspace,
        HOURLY_CUTOFFS,
        access=DatasetReader(spark, sf_dir).read("access_events"),
    )
    for run in replay:
        with run:
            archive = ingestion.archive_access(
                run, replay.stream("access"), workspace / "archive"
            )
    return (
        archive.read()
        .filter("event_date IS NOT NULL")
        .groupBy("event_date", "event_hour")
        .agg(
            count("*").alias("requests"),
            coalesce(F.sum("body_bytes"), lit(0)).alias("total_bytes"),
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
        )
    )


_REQUIRED_FIELDS = ", ".join(
    f"('{topic}', '{field.json_name}', '{field.type}')"
    for topic, record in ingestion.TOPIC_RECORDS.items()
    for field in record
)
VALIDATE_TOPIC_RECORDS_SQL = rf"""
    WITH records AS {sql.json_documents("(FROM topic_records WHERE topic IN ('access', 'client', 'raw'))", "payload")},
    fields AS (
        SELECT *, doc -> ('$."' || field_name || '"') AS value, json_exists(doc, '$."' || field_name || '"') AS present
        FROM records JOIN (VALUES {_REQUIRED_FIELDS}) AS required (topic, field_name, type) USING (topic)
        WHERE doc IS NOT NULL)
    SELECT record_id, '' AS field_name, topic, 'not_object' AS problem FROM records WHERE doc IS NULL
    UNION ALL
    SELECT record_id, field_name, topic, if(present, 'wrong_type', 'missing') FROM fields
    WHERE CASE type
        WHEN 'string' THEN json_type(value) = 'VARCHAR'
        WHEN 'array<string>' THEN json_type(value) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(value, '$[*]'))
        ELSE regexp_full_match(value::VARCHAR, '-?\d+') END IS NOT TRUE"""


def validate_topic_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each record against its topic's schema and return one row per violation."""
    validated = ingestion.validate_topics(
        DatasetReader(spark, sf_dir).read("topic_records"),
        create_workspace(spark, "validate"),
    )
    violations = validated.filter("verdict = 'invalid'").select(
        "record_id", "topic", inline("violations")
    )
    return violations.select("record_id", "field_name", "topic", "problem")


PREVIEW_TOPICS_SQL = """
    SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY arrived_at, record_id)::INT AS place,
        record_id, payload
    FROM topic_records QUALIFY place <= 20"""


def preview_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Print the earliest records of each topic."""
    earliest = topics.get_earliest_records(
        DatasetReader(spark, sf_dir).read("topic_records")
    )
    ordered = earliest.select("topic", "place", "record_id", "payload").orderBy(
        "topic", "place"
    )
    for row in ordered.toLocalIterator():
        print(*row, sep="\t")
    return ordered


PREVIEW_SQL = (
    f"FROM {sql.stored('popular')} ORDER BY window_end_ms DESC, site_section LIMIT 20"
)


def preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Print the latest rows of the popularity table."""
    popularity = DatasetReader(spark, sf_dir).results("popular").drop("window_end")
    return topics.preview(popularity.orderBy(desc("window_end_ms"), "site_section"))


def _publish(spark: SparkSession, sf_dir: str, topic: str, record: Record) -> DataFrame:
    workspace = create_workspace(spark, "publish")
    broker = FolderBroker(workspace / "topics")
    with Run(workspace / "checkpoint") as run:
        topics.write_json_topic(
            run,
            DatasetReader(spark, sf_dir).stream(f"{topic}_events"),
            broker,
            topic,
            record,
        )
    return topics.read_json_topic(broker, topic, record, streaming=False)

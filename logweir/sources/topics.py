"""Topics of keyless JSON records, backed by Kafka or the file system."""

import re
from collections.abc import Iterable, Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract

from logweir.operators.frames import top_per_group
from logweir.operators.records import decode_records, encode_record
from logweir.schemas import ENVELOPE, Record, columns
from logweir.storage import Folder, create_file_reader
from logweir.streaming.runs import Run
from logweir.streaming.sinks import Batch, Sink, batch_sink, publish_batch

_KAFKA_SCHEME = "kafka://"
_TOPIC_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


class Broker(Protocol):
    """The interface for reading and writing named topics."""

    def read(self, topic: str, streaming: bool = True) -> DataFrame:
        """Read the topic's records as ``topic_partition`` and ``payload`` columns."""

    def sink(self, topics: Iterable[str]) -> Sink:
        """Return a sink for these topics that accepts ``topic``, ``value`` and, optionally, ``partition`` columns."""

    def write(self, records: DataFrame, batch: Batch) -> None:
        """Append one batch of records with the columns described in ``sink``."""

    def declare(self, topics: Iterable[str]) -> None:
        """Ensure readers can open these topics before anything is written to them."""


class FolderBroker:
    """Stores each topic as a subfolder of files with one record per line. Every record is written exactly once."""

    def __init__(self, root: Folder, options: Mapping[str, str] | None = None):
        self.root = root
        self.options = dict(options or {})

    def read(self, topic: str, streaming: bool = True) -> DataFrame:
        reader = create_file_reader(self.root.spark, streaming)
        lines = reader.options(recursiveFileLookup=True, **self.options).text(
            self._folder(topic).path
        )
        partition = regexp_extract(
            "_metadata.file_path", r"/partition=(\d+)/[^/]*$", 1
        ).try_cast("int")
        return lines.select(
            coalesce(partition, lit(0)).alias("topic_partition"),
            col("value").alias("payload"),
        )

    def sink(self, topics: Iterable[str]) -> Sink:
        self.declare(topics)
        return batch_sink(self.write)

    def declare(self, topics: Iterable[str]) -> None:
        for topic in topics:
            self._folder(topic).create()

    def write(self, records: DataFrame, batch: Batch) -> None:
        partition_cols = [
            name for name in ("topic", "partition") if name in records.columns
        ]
        publish_batch(records, batch, self.root, partition_cols, "text")

    def _folder(self, topic: str) -> Folder:
        if not _TOPIC_NAME.fullmatch(topic):
            raise ValueError(
                f"{topic!r} is no topic name: use letters, digits, '.', '_' and '-'"
            )
        return self.root / topic


class KafkaBroker:
    """Uses Spark's Kafka connector. Delivery is at least once: a crash can duplicate one micro-batch's records."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def read(self, topic: str, streaming: bool = True) -> DataFrame:
        reader = (self.spark.readStream if streaming else self.spark.read).format(
            "kafka"
        )
        records = (
            reader.options(subscribe=topic, startingOffsets="earliest")
            .options(**self.options)
            .load()
        )
        return records.selectExpr(
            "partition AS topic_partition", "CAST(value AS string) AS payload"
        )

    def sink(self, topics: Iterable[str]) -> Sink:
        return lambda stream, _: stream.writeStream.format("kafka").options(
            **self.options
        )

    def declare(self, topics: Iterable[str]) -> None:
        """Do nothing: Kafka topics are auto-created or provisioned by administrators."""

    def write(self, records: DataFrame, batch: Batch) -> None:
        records.write.format("kafka").options(**self.options).mode("append").save()


def open_broker(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Broker:
    """Open the broker at ``kafka://host:port[,host:port]`` or at a folder path."""
    if address.startswith(_KAFKA_SCHEME):
        return KafkaBroker(spark, address.removeprefix(_KAFKA_SCHEME), options)
    return FolderBroker(Folder(spark, address), options)


def read_json_topic(
    broker: Broker, topic: str, record_schema: Record, streaming: bool = True
) -> DataFrame:
    """Read a topic as typed rows, skipping payloads that are not JSON objects."""
    return parse_json_records(broker.read(topic, streaming), record_schema)


def read_envelopes(broker: Broker, topic: str) -> DataFrame:
    """Stream a topic of envelopes. Payloads that are not JSON objects set only ``damaged_record``, as raw text."""
    field_exprs = (
        f"IF(is_object, {name}, NULL) AS {name}" for name in columns(ENVELOPE)
    )
    envelopes = decode_records(broker.read(topic), ENVELOPE)
    return envelopes.selectExpr(
        *field_exprs, "IF(is_object, NULL, payload) AS damaged_record"
    )


def parse_json_records(
    records: DataFrame, record_schema: Record, keep: Iterable[str] = ()
) -> DataFrame:
    """Parse the payloads that are JSON objects, returning the ``keep`` columns followed by the schema's columns."""
    return (
        decode_records(records, record_schema)
        .filter("is_object")
        .select(*keep, *columns(record_schema))
    )


def register_json_table(
    view_name: str,
    records: DataFrame,
    record_schema: Record,
    aliases: Mapping[str, str] | None = None,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Parse raw records and register them as a typed, append-only temporary view."""
    parsed_df = parse_json_records(records, record_schema, keep).withColumnsRenamed(
        dict(aliases or {})
    )
    parsed_df.createOrReplaceTempView(view_name)
    return parsed_df


def write_json_topic(
    run: Run,
    df: DataFrame,
    broker: Broker,
    topic: str,
    record_schema: Record,
    output_mode: str = "append",
) -> None:
    """Start publishing each row of a stream as a JSON record. The query is named after the topic."""
    records = df.select(
        lit(topic).alias("topic"), encode_record(record_schema).alias("value")
    )
    run.start(topic, records, broker.sink([topic]), output_mode)


def get_earliest_records(records: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` records of each topic by arrival time, with their rank in ``place``."""
    return top_per_group(records, ["topic"], ["arrived_at", "record_id"], limit)


def preview(df: DataFrame, limit: int = 20) -> DataFrame:
    """Print the first rows of a batch DataFrame, untruncated, and return them. For a stream, use ``console_sink``."""
    df.show(limit, truncate=False)
    return df.limit(limit)

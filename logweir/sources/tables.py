"""Recorded datasets: folders of Parquet tables with historical traffic, stored results and a model."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from logweir.detection.tree import NODE_SCHEMA, Tree
from logweir.schemas import ACCESS, CLIENT, ENVELOPE, LABELLED_ACCESS, to_ddl
from logweir.storage import create_file_reader

SCHEMAS = {
    "access_events": f"access_id bigint, arrived_at timestamp, {to_ddl(ACCESS)}",
    "client_events": f"client_event_id bigint, arrived_at timestamp, {to_ddl(CLIENT)}",
    "log_lines": "line_id bigint, host_name string, file_path string, log_tag string, line_text string",
    "log_envelopes": f"envelope_id bigint, {to_ddl(ENVELOPE)}",
    "topic_records": (
        "record_id bigint, topic string, topic_partition int, topic_offset bigint, arrived_at timestamp, "
        "payload string"
    ),
    "event_dump": "line_id bigint, line_text string",
    "labelled_requests": f"sample_id bigint, {to_ddl(LABELLED_ACCESS)}",
    "tree_nodes": NODE_SCHEMA,
    "popular_stored": "site_section string, window_end timestamp, hits bigint",
    "latency_stored": "window_end timestamp, window_date date, min_ms bigint, max_ms bigint, avg_ms double",
    "malicious_stored": "window_end timestamp, window_date date, requests bigint, flagged bigint",
    "result_dump": "line_id bigint, file_name string, dump_format string, line_text string",
}


class DatasetReader:
    """Reads ``<folder>/<table>.parquet``, which can be a single file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def stream(self, table: str) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        # The file stream source rejects a single file path, but accepts a glob that matches only that file.
        escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.folder)
        return (
            create_file_reader(self.spark)
            .schema(SCHEMAS[table])
            .parquet(f"{escaped_folder}/{{{table}}}.parquet")
        )

    def results(self, name: str) -> DataFrame:
        """Read the stored ``popular``, ``latency`` or ``malicious`` results and add ``window_end_ms``."""
        return self.read(f"{name}_stored").withColumn(
            "window_end_ms", unix_millis("window_end")
        )

    def tree(self) -> Tree:
        return Tree.from_table(self.read("tree_nodes"))

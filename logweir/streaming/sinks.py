"""Streaming sinks. Spark replays the last micro-batch after a failure, so every sink here tolerates replays."""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from logweir.session import scoped_settings
from logweir.storage import Folder, create_file_reader, write_partitioned

# Builds a DataStreamWriter from a streaming DataFrame and the query's checkpoint directory.
Sink = Callable[[DataFrame, Folder], DataStreamWriter]


class Batch(NamedTuple):
    """Micro-batch identifier. Both fields are stable across replays, and ``writer`` is unique per checkpoint."""

    writer: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.writer}-{self.number:010d}"


def batch_sink(write_fn: Callable[[DataFrame, Batch], None]) -> Sink:
    """Create a ``foreachBatch`` sink. ``write_fn`` must be idempotent because batches can be replayed."""

    def create_writer(stream_df: DataFrame, checkpoint_dir: Folder) -> DataStreamWriter:
        writer_id = checkpoint_dir.remember("writer-id", uuid.uuid4().hex[:12])

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Stateful queries disable adaptive query execution. Re-enable it, as this write is a regular batch job.
            with scoped_settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                write_fn(batch_df, Batch(writer_id, batch_id))

        return stream_df.writeStream.foreachBatch(write_batch)

    return create_writer


class ParquetSink:
    """Appends a stream to a Parquet table with exactly-once semantics."""

    def __init__(self, folder: Folder, partition_by: Sequence[str] = ()):
        self.folder = folder
        self.partition_by = partition_by
        self._schema: StructType | None = None

    def __call__(self, stream_df: DataFrame, _: Folder) -> DataStreamWriter:
        self._schema = stream_df.schema
        writer = stream_df.writeStream.format("parquet").option(
            "path", self.folder.path
        )
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    def stamped(self, **constants: object) -> Sink:
        """Wrap this sink to add literal metadata columns, such as a run ID, to every row."""
        literal_cols = {name: lit(value) for name, value in constants.items()}
        return lambda stream_df, checkpoint_dir: self(
            stream_df.withColumns(literal_cols), checkpoint_dir
        )

    def read(self) -> DataFrame:
        """Read all rows committed so far."""
        if self._schema is None:
            return self.folder.spark.read.parquet(self.folder.path)
        return (
            self.folder.spark.read.schema(self._schema)
            .parquet(self.folder.path)
            .select(*self._schema.names)
        )

    def stream(self) -> DataFrame:
        """Read committed rows as a stream. The query writing to this sink must already have started.

        Spark discovers new files from the table's commit log, which avoids repeated directory listings.
        """
        fields = sorted(self._schema, key=lambda field: field.name in self.partition_by)
        return (
            create_file_reader(self.folder.spark)
            .schema(StructType(fields))
            .parquet(self.folder.create().path)
        )


def console_sink(num_rows: int = 20) -> Sink:
    """Create a sink that prints the first ``num_rows`` rows of each micro-batch."""
    return lambda stream_df, _: stream_df.writeStream.format("console").options(
        numRows=num_rows, truncate=False
    )


def append_batch(batch_df: DataFrame, batch: Batch, folder: Folder) -> None:
    """Append a micro-batch to a Parquet directory with exactly-once semantics."""
    with folder.staging() as staging_dir:
        # Evaluate replayed batches too, since a stateful query only commits its state when the batch is computed.
        batch_df.write.parquet(staging_dir.path)
        if not (folder / batch.name).exists():
            staging_dir.publish(folder / batch.name)


def read_batches(
    folder: Folder, schema: StructType | str, streaming: bool = False
) -> DataFrame:
    """Read all Parquet batches published to a directory."""
    return (
        create_file_reader(folder.spark, streaming)
        .schema(schema)
        .parquet(folder.create().path, recursiveFileLookup=True)
    )


def publish_batch(
    batch_df: DataFrame,
    batch: Batch,
    root: Folder,
    partition_by: Sequence[str],
    file_format: str,
) -> None:
    """Write a micro-batch exactly once to ``root/<first partition column value>/<batch name>/``.

    All partitions are staged in a single pass, then each is published atomically. A replayed batch only
    publishes the partitions that are still missing after a failure.
    """
    with root.staging() as staging_dir:
        write_partitioned(batch_df, staging_dir, partition_by, file_format)
        for partition_name in staging_dir.names():
            target_dir = root / partition_name.partition("=")[2] / batch.name
            if not target_dir.exists():
                (staging_dir / partition_name).publish(target_dir)

"""Replay recorded rows unchanged, in their original format and arrival order."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit, unix_millis

from logweir.sources.logfiles import ORIGIN_COLUMNS
from logweir.storage import Folder, create_file_reader
from logweir.streaming.runs import RunMode, Run


def restore_log_files(lines: DataFrame, folder: Folder) -> Folder:
    """Write the lines of one log back to plain text files."""
    lines.select("line_text").write.text(folder.path)
    return folder


def restore_collected_logs(lines: DataFrame, folder: Folder) -> Folder:
    """Write lines in order to text files partitioned by log, host and path, as ``read_collected_logs`` expects."""
    ordered = lines.hint("rebalance", *ORIGIN_COLUMNS).sortWithinPartitions(
        *ORIGIN_COLUMNS, "line_id"
    )
    ordered.select(*ORIGIN_COLUMNS, "line_text").write.partitionBy(
        *ORIGIN_COLUMNS
    ).text(folder.path)
    return folder


def restore_dump_files(lines: DataFrame, folder: Folder) -> Folder:
    """Write dump lines back to text files, prefixing each line with its ID and a tab."""
    lines.select(concat_ws("\t", "line_id", "line_text")).write.text(folder.path)
    return folder


class Replay:
    """Replays recorded tables to a streaming job in batches, restarting the job between batches.

    Tables are split by ``arrived_at``; rows exactly on a cutoff go to the later batch. Each iteration moves one
    batch from staging to the input folders and yields the run to process it. The last run uses ``RunMode.DRAIN``.
    """

    def __init__(self, folder: Folder, cutoffs_ms: Sequence[int], **tables: DataFrame):
        self.folder = folder
        self.deliveries = len(cutoffs_ms) + 1
        self._schemas = {name: df.schema for name, df in tables.items()}
        arrival_ms = unix_millis("arrived_at")
        batch_number = sum(
            ((arrival_ms >= cutoff).cast("int") for cutoff in cutoffs_ms), lit(1)
        )
        for name, df in tables.items():
            df.withColumn("delivery", batch_number).write.partitionBy(
                "delivery"
            ).parquet(self._held(name).path)
            self._inbox(name).create()

    def stream(self, name: str) -> DataFrame:
        return self._read(name, streaming=True)

    def delivered(self, name: str) -> DataFrame:
        """Return the rows replayed so far as a static DataFrame."""
        return self._read(name, streaming=False)

    def __iter__(self) -> Iterator[Run]:
        for batch_number in range(1, self.deliveries + 1):
            for name in self._schemas:
                batch_folder = self._held(name) / f"delivery={batch_number}"
                if batch_folder.exists():
                    batch_folder.move_to(self._inbox(name) / str(batch_number))
            yield Run(
                self.folder / "checkpoint",
                RunMode.DRAIN if batch_number == self.deliveries else RunMode.CATCH_UP,
            )

    def _read(self, name: str, streaming: bool) -> DataFrame:
        reader = create_file_reader(self.folder.spark, streaming).schema(
            self._schemas[name]
        )
        return reader.parquet(self._inbox(name).path, recursiveFileLookup=True)

    def _held(self, name: str) -> Folder:
        return self.folder / "held" / name

    def _inbox(self, name: str) -> Folder:
        return self.folder / "inbox" / name

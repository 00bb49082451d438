"""Versioned outputs that can be replaced atomically.

Overwriting a folder deletes the old contents before the new ones exist. Instead, each completed write is
published as a ``version=N`` subfolder, and readers use the highest version. A job can therefore be rerun or
killed at any time without breaking its readers.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from logweir.storage import Folder, OwnFolder, write_partitioned

# How many of its own versions a long-running writer retains, so that in-flight reads can finish.
KEPT_VERSIONS = 10

_VERSION_PREFIX = "version="


class VersionedFolder:
    """Manages the versions of one folder. An instance only deletes versions that it published itself."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._published: deque[OwnFolder] = deque()

    def numbers(self) -> list[int]:
        """Return the version numbers in ascending order."""
        return [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in self.folder.names()
            if name.startswith(_VERSION_PREFIX)
        ]

    def latest(self, up_to: float = float("inf")) -> int | None:
        return max(
            (number for number in self.numbers() if number <= up_to), default=None
        )

    def at(self, number: int) -> Folder:
        return self.folder / f"{_VERSION_PREFIX}{number:010d}"

    def current(self) -> Folder:
        """Return the latest version, or the folder itself if it is unversioned, as when another tool wrote it."""
        number = self.latest()
        return self.folder if number is None else self.at(number)

    def publish(self, staging_dir: OwnFolder, number: int | None = None) -> Folder:
        """Publish a staging folder as the next or the given version. The version is empty if nothing was staged."""
        target = self.at((self.latest() or 0) + 1 if number is None else number)
        self._published.append(staging_dir.create().publish(target))
        if len(self._published) > KEPT_VERSIONS:
            self._published.popleft().remove()
        return target

    @contextmanager
    def new(self) -> Iterator[Folder]:
        """Yield a staging folder and publish it as the next version if the block succeeds."""
        with self.folder.staging() as staging_dir:
            yield staging_dir
            self.publish(staging_dir)

    def save(
        self, rows: DataFrame, *partition_cols: str, number: int | None = None
    ) -> DataFrame:
        """Publish the rows as a Parquet table and return a DataFrame that reads the saved files."""
        with self.folder.staging() as staging_dir:
            rows.write.parquet(
                staging_dir.path, partitionBy=list(partition_cols) or None
            )
            version_dir = self.publish(staging_dir, number)
        return (
            self.folder.spark.read.schema(rows.schema)
            .parquet(version_dir.path)
            .select(*rows.columns)
        )


def save_table(rows: DataFrame, folder: Folder, *partition_cols: str) -> DataFrame:
    """Publish the rows as the folder's next version and return a DataFrame that reads the saved files."""
    return VersionedFolder(folder).save(rows, *partition_cols)


def load_table(folder: Folder, schema: StructType | str) -> DataFrame:
    """Read the current version of a Parquet table."""
    return folder.spark.read.schema(schema).parquet(
        VersionedFolder(folder).current().path
    )


def save_lines_by_output(
    lines: DataFrame, root: Folder, outputs: Iterable[str]
) -> None:
    """Publish the ``value`` of each row as a line under ``root/<output>``, in one pass over the rows."""
    with root.staging() as staging_dir:
        write_partitioned(lines, staging_dir, ["output"], "text")
        for output in outputs:
            VersionedFolder(root / output).publish(staging_dir / f"output={output}")

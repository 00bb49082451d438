"""Utilities for the Hadoop file systems that Spark reads and writes."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache, cached_property
from typing import Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from logweir.session import is_local, scoped_settings

# By default Spark ignores files over a week older than the newest one, which often includes restored or synced files.
UNLIMITED_FILE_AGE = "3650000d"


class Folder:
    """A path on any Hadoop file system.

    Output is committed by renaming a completed folder into place, so the file system should rename
    folders atomically, as HDFS, POSIX mounts and object stores with a hierarchical namespace do.
    """

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")
        if not self.path:
            raise ValueError("a folder needs a path")

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def scheme(self) -> str:
        return self._files.getUri().getScheme()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> Self:
        if not self.exists():
            self._files.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        Folder(self.spark, target._location.getParent().toString() or ".").create()
        if not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")
        # Race condition: if the target folder was created after the check, Hadoop has moved this one into it.
        nested = target / self._location.getName()
        if self._files.isDirectory(target._location) and nested.exists():
            self._files.rename(nested._location, self._location)
            raise FileExistsError(target.path)

    def remember(self, name: str, text: str) -> str:
        """Write a small file if it does not exist, and return the file's contents."""
        if not (self / name).exists():
            temp_file = self / f"_{name}-{uuid.uuid4().hex}"
            stream = self._files.create(temp_file._location, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            temp_file.move_to(self / name)
        return (self / name).read_text()

    def read_text(self) -> str:
        """Read the file at this path as text. Intended for small files."""
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def staging(self) -> Iterator["OwnFolder"]:
        """Yield a new hidden staging subfolder, and delete anything left in it on exit."""
        staging_dir = OwnFolder(self.spark, f"{self.path}/_staging-{uuid.uuid4().hex}")
        try:
            yield staging_dir
        finally:
            staging_dir.remove()


class OwnFolder(Folder):
    """A folder created by this process. Only these folders can be deleted."""

    def publish(self, target: Folder) -> "OwnFolder":
        """Publish the contents by atomically renaming this folder to ``target``."""
        self.move_to(target)
        return OwnFolder(self.spark, target.path)

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def vacate(self) -> None:
        """Delete the contents but leave a tombstone, so that a slow writer can never publish to this path."""
        self.remember("_vacated", "")
        for name in self.names():
            (self / name).remove()


def create_file_reader(
    spark: SparkSession, streaming: bool = True, max_file_age: str = UNLIMITED_FILE_AGE
) -> DataFrameReader | DataStreamReader:
    """Create a batch reader, or a stream reader that by default reads every new file regardless of modification time.

    A stream tracks the names of the files within ``max_file_age`` of the newest, and skips all older ones.
    """
    return (
        spark.readStream.option("maxFileAge", max_file_age) if streaming else spark.read
    )


def write_partitioned(
    df: DataFrame, folder: Folder, partition_cols: Sequence[str], file_format: str
) -> None:
    """Write rows to a small number of partition folders, using concurrent file writers to avoid a per-task sort."""
    with scoped_settings(
        df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "16"}
    ):
        df.write.partitionBy(*partition_cols).format(file_format).save(folder.path)


def create_workspace(spark: SparkSession, purpose: str) -> Folder:
    """A fresh folder that all executors can reach, under the session's ``spark.checkpoint.dir``."""
    shared_root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_root:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        shared_root = _get_local_workspace_root()
    return Folder(spark, shared_root) / f"{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_workspace(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Yield a folder from ``create_workspace`` and delete it on exit."""
    folder = OwnFolder(spark, create_workspace(spark, purpose).path)
    try:
        yield folder
    finally:
        folder.remove()


@cache
def _get_local_workspace_root() -> str:
    return tempfile.mkdtemp(prefix="logweir-")

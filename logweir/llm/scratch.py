"""Intermediate tables under ``spark.checkpoint.dir``, which outlive any executor."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from logweir.session import scoped_settings
from logweir.storage import Folder, OwnFolder, create_workspace

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write the DataFrame to a new directory and read it back. The directory is not cleaned up."""
    return _write_and_read(df, create_workspace(df.sparkSession, purpose))


class ScratchDir:
    """A new directory for an operator's intermediate tables. Deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = OwnFolder(spark, create_workspace(spark, purpose).path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def table(self, df: DataFrame) -> DataFrame:
        """Eagerly write the DataFrame and read it back, truncating its lineage."""
        return _write_and_read(df, self._folder / uuid.uuid4().hex)

    def bucketed(self, df: DataFrame, key: str, n_buckets: int) -> DataFrame:
        """Like ``table``, but bucket by ``key`` so the result can be grouped by it repeatedly without a shuffle."""
        table_name = f"scratch_{uuid.uuid4().hex}"
        writer = _parquet_writer(df.repartition(n_buckets, key)).bucketBy(
            n_buckets, key
        )
        with scoped_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            writer.saveAsTable(table_name, path=(self._folder / table_name).path)
        # The DataFrame retains the file locations and bucket spec, so the catalog entry can be dropped immediately.
        bucketed_df = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        return bucketed_df


def _parquet_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("parquet").option("compression", "zstd")


def _write_and_read(df: DataFrame, folder: Folder) -> DataFrame:
    with scoped_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        _parquet_writer(df).save(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)

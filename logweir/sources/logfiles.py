"""Read log files as envelopes. Spark reads each file once, so files must be complete when they appear."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, current_timestamp, lit

from logweir.functions.times import format_shipping_time
from logweir.storage import UNLIMITED_FILE_AGE, Folder, create_file_reader

ENVELOPE_VERSION = "1"

ORIGIN_COLUMNS = ("log_tag", "host_name", "file_path")


def read_log_lines(
    folder: Folder,
    tag: str,
    host: str | None = None,
    streaming: bool = True,
    max_file_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Recursively read a folder's log files and return one envelope per line, tagged with ``tag``."""
    lines = create_file_reader(folder.spark, streaming, max_file_age).text(
        folder.path, recursiveFileLookup=True
    )
    return _wrap_in_envelopes(
        lines, lit(tag), lit(host).cast("string"), col("_metadata.file_path")
    )


def read_collected_logs(
    root: Folder, streaming: bool = True, max_file_age: str = UNLIMITED_FILE_AGE
) -> DataFrame:
    """Read log files collected from multiple servers and return one envelope per line.

    Files are partitioned by origin: ``log_tag=access/host_name=web-1/file_path=%2Fvar%2Flog%2Faccess.log/``.
    Filtering on tags prunes the other logs' partitions.
    """
    if not streaming and not root.names():
        # Without partition directories, Spark would treat the origin columns as data columns of the text files.
        return read_log_lines(root, "", streaming=False)
    reader = create_file_reader(root.spark, streaming, max_file_age)
    lines = reader.schema(
        ", ".join(f"{name} string" for name in ("value", *ORIGIN_COLUMNS))
    ).text(root.path)
    return _wrap_in_envelopes(
        lines, *(coalesce(name, lit("")) for name in ORIGIN_COLUMNS)
    )


def _wrap_in_envelopes(
    lines: DataFrame, tag: Column, host: Column, path: Column
) -> DataFrame:
    return lines.select(
        format_shipping_time(current_timestamp()).alias("shipped_at"),
        array(tag).alias("tags"),
        lit(ENVELOPE_VERSION).alias("envelope_version"),
        col("value").alias("message"),
        path.alias("file_path"),
        host.alias("host_name"),
    )

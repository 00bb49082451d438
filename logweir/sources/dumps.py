"""Readers for text dumps of topics and result tables.

Like the log parsers, each reader adds a ``reason`` column that is null for valid lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    is_variant_null,
    size,
    split,
    trim,
    when,
    xxhash64,
)

from logweir.functions.text import strict_date, strict_int
from logweir.functions.times import DUMP_TIME, parse_log_time_millis
from logweir.operators.frames import evaluate_once, number_duplicates
from logweir.operators.records import decode_records, variant_integer
from logweir.schemas import ACCESS, Field, Record
from logweir.storage import Folder

RESULT_ROW: Record = (
    Field("window_date", "date", "string"),
    Field("window_end_ms", "timestamp", "variant"),
    Field("requests", "value", "variant"),
)

# Non-data lines in a table dump: blank lines, the header, its separator and the row count footer.
_NON_DATA_LINE_PATTERN = (
    r"\A *(?:|date *\| *timestamp *\| *value|[-+]+|\(\d+ rows?\)) *\z"
)


def read_dump_lines(folder: Folder, numbered: bool = False) -> DataFrame:
    """Read text files into ``line_text``, with a ``line_id`` that is higher for newer lines.

    In ``numbered`` files, each line starts with its ID and a tab. Otherwise the ID is the line's position,
    with files ordered by path. Positional IDs preserve line order but are not stable across runs.
    """
    lines = folder.spark.read.text(folder.path, recursiveFileLookup=True)
    if numbered:
        return lines.selectExpr(
            r"try_cast(substring_index(value, '\t', 1) AS bigint) AS line_id",
            r"substring(value, instr(value, '\t') + 1) AS line_text",
        )
    position = "_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS sequence"
    return lines.selectExpr(f"struct({position}) AS line_id", "value AS line_text")


def read_event_dump(folder: Folder, numbered: bool = False) -> DataFrame:
    """Read access events from a console dump of their topic, skipping status lines that start with ``%``.

    If the lines are not ``numbered``, ``line_id`` is a hash of the text and its occurrence number.
    This gives duplicate lines distinct IDs and keeps all IDs deterministic across runs.
    """
    lines = read_dump_lines(folder, numbered).filter(~col("line_text").startswith("%"))
    if not numbered:
        occurrences = number_duplicates(lines.select("line_text"))
        lines = occurrences.select(
            xxhash64("line_text", "copy").alias("line_id"), "line_text"
        )
    events = decode_records(lines, ACCESS, "line_text")
    return events.withColumn("reason", when(~col("is_object"), "not_object")).drop(
        "is_object"
    )


def read_table_dump(folder: Folder, numbered: bool = False) -> DataFrame:
    """Parse result rows from lines like ``2025-03-07 | 2025-03-07 22:44:45.000000+0000 | 21``.

    Headers and footers are matched by content, since dumps may be concatenated and files may be split.
    """
    lines = read_dump_lines(folder, numbered).filter(
        ~col("line_text").rlike(_NON_DATA_LINE_PATTERN)
    )
    date, timestamp, value = (trim(get("_cells", index)) for index in range(3))
    reason = (
        when(size("_cells") != 3, "layout")
        .when(col("window_date").isNull() | col("window_end_ms").isNull(), "time")
        .when(col("requests").isNull() & (value != "null"), "number")
    )
    fields = {
        "window_date": strict_date(date),
        "window_end_ms": parse_log_time_millis(timestamp, DUMP_TIME),
        "requests": strict_int(value),
    }
    split_lines = evaluate_once(lines, "_cells", split("line_text", r"\|"))
    return split_lines.withColumns(fields).withColumn("reason", reason).drop("_cells")


def read_json_rows(folder: Folder, numbered: bool = False) -> DataFrame:
    """Parse result rows from JSON objects with ``date``, ``timestamp`` (epoch millis or string) and ``value``."""
    timestamp = col("window_end_ms")
    value = col("requests")
    count = variant_integer(value, "int")
    fields = {
        "window_date": strict_date(col("window_date")),
        "window_end_ms": coalesce(
            variant_integer(timestamp, "bigint"),
            parse_log_time_millis(timestamp.try_cast("string"), DUMP_TIME),
        ),
        "requests": count,
        "_no_number": count.isNull() & value.isNotNull() & ~is_variant_null(value),
    }
    reason = (
        when(~col("is_object"), "not_object")
        .when(col("window_date").isNull() | timestamp.isNull(), "time")
        .when(col("_no_number"), "number")
    )
    decoded = decode_records(read_dump_lines(folder, numbered), RESULT_ROW, "line_text")
    return (
        decoded.withColumns(fields)
        .withColumn("reason", reason)
        .drop("is_object", "_no_number")
    )

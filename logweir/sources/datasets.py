"""JSON datasets for exchanging data with tools outside Spark."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, btrim, concat, concat_ws, lit, to_json

from logweir.operators.records import encode_record
from logweir.schemas import Record
from logweir.sources.versions import VersionedFolder
from logweir.storage import Folder

# JSON array files are not splittable, so a read task loads the whole file into memory.
ARRAY_FILE_BYTES = 32 << 20
# Write tasks emit each file in chunks of about this size.
_CHUNK_BYTES = 1 << 20


class JsonDataset:
    """A dataset stored as JSON Lines or, if ``arrays`` is set, as one indented JSON array per file."""

    def __init__(self, folder: Folder, record: Record, arrays: bool = False):
        self.versions = VersionedFolder(folder)
        self.record = record
        self.arrays = arrays

    def save(
        self, rows: DataFrame, file_bytes: int = ARRAY_FILE_BYTES
    ) -> "JsonDataset":
        with self.versions.new() as new_version:
            if self.arrays:
                _write_json_arrays(
                    rows.select(_to_indented_json(self.record)), new_version, file_bytes
                )
            else:
                rows.select(encode_record(self.record)).write.text(new_version.path)
        return self

    def load(self) -> DataFrame:
        """Load the dataset, mapping JSON names to column names. Fails on a corrupt file instead of dropping rows."""
        schema = ", ".join(f"`{field.json_name}` {field.type}" for field in self.record)
        current_version = self.versions.current()
        df = current_version.spark.read.json(
            current_version.path, schema, multiLine=self.arrays, mode="FAILFAST"
        )
        return df.toDF(*(field.column for field in self.record))


def _to_indented_json(record: Record) -> Column:
    """Serialize a row of scalar fields as an indented JSON array element with one field per line."""
    members = (
        concat(
            lit(f'        "{field.json_name}": '),
            btrim(to_json(array(field.column)), lit("[]")),
        )
        for field in record
    )
    return concat(lit("    {\n"), concat_ws(",\n", *members), lit("\n    }"))


def _write_json_arrays(elements: DataFrame, folder: Folder, file_bytes: int) -> None:
    """Write each partition as JSON arrays of about ``file_bytes``, without shuffling or buffering a whole file.

    Each chunk is one text row, and Spark starts a new file after ``maxRecordsPerFile`` rows. If large elements
    fill an array in fewer chunks, the file is padded with blank lines so that the next array starts a new file.
    """
    rows_per_file = max(1, math.ceil(file_bytes / _CHUNK_BYTES))

    def format_json_arrays(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows_written, starts_file = 0, True
        for chunk, ends_file in _pieces(batches, file_bytes):
            if starts_file and (padding_rows := -rows_written % rows_per_file):
                yield pa.record_batch({"value": [""] * padding_rows})
                rows_written += padding_rows
            body = pc.binary_join(
                pa.ListArray.from_arrays([0, len(chunk)], chunk), ",\n"
            )
            chunk_text = pc.binary_join_element_wise(
                "[\n" if starts_file else "", body, "\n]" if ends_file else ",", ""
            )
            yield pa.record_batch({"value": chunk_text})
            rows_written = rows_written + 1
            starts_file = ends_file

    elements.mapInArrow(format_json_arrays, "value string").write.option(
        "maxRecordsPerFile", rows_per_file
    ).text(folder.path)


def _pieces(
    batches: Iterator[pa.RecordBatch], file_bytes: int
) -> Iterator[tuple[pa.Array, bool]]:
    """Yield ``(chunk, ends_file)`` pairs. Only a file's last chunk can be smaller than ``_CHUNK_BYTES``."""
    buffer = pa.array([], pa.string())
    remaining_bytes = file_bytes
    for batch in batches:
        buffer = pa.concat_arrays([buffer, batch.column(0).cast(pa.string())])
        end_offsets = np.cumsum(pc.binary_length(buffer).to_numpy())
        # Keep at least one element buffered so that there is a final chunk to close the last file.
        while (
            count := end_offsets.searchsorted(min(remaining_bytes, _CHUNK_BYTES)) + 1
        ) < len(buffer):
            chunk_bytes = end_offsets[count - 1]
            yield buffer[:count], chunk_bytes >= remaining_bytes
            remaining_bytes = (
                file_bytes
                if chunk_bytes >= remaining_bytes
                else remaining_bytes - chunk_bytes
            )
            buffer = buffer[count:]
            end_offsets = end_offsets[count:] - chunk_bytes
    if len(buffer):
        yield buffer, True

"""Helpers for deriving columns from document text."""

from collections.abc import Callable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.llm.arrays import slice_by_size

SLICE_BYTES = 1 << 20

BatchFunction = Callable[[pa.Array], Sequence]


def sanitized_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(name), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_batch_columns(
    df: DataFrame,
    text: Column,
    schema: str,
    make_batch_fn: Callable[[], BatchFunction],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing existing columns with the same names.

    Each task calls ``make_batch_fn`` once. The resulting function receives about ``slice_bytes`` of text per call,
    which bounds its memory use, and returns the values of each new column. Only ``text`` leaves the JVM.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct))

    @arrow_udf(struct)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for texts in batches:
            batch_fn = batch_fn or make_batch_fn()
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), slice_bytes
            ):
                columns = zip(batch_fn(texts[row_slice]), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic, or Catalyst would re-evaluate it for each filter on its results.
    result_col = unique_column_name(df, "computed")
    computed = df.withColumn(result_col, compute.asNondeterministic()(text))
    return computed.withColumns(
        {name: col(result_col)[name] for name in struct.names}
    ).drop(result_col)

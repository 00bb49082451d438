"""Comparing a query's rows with those of its SQL definition."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from logweir.sources.tables import SCHEMAS


def open_duckdb_dataset(folder: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_same_rows(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Same columns and the same multiset of rows; floats may differ in their last digits."""
    assert actual.columns == expected.columns
    got = sorted(
        (tuple(row.values()) for row in actual.toArrow().to_pylist()), key=_sort_key
    )
    wanted = sorted(expected.fetchall(), key=_sort_key)
    for mine, theirs in zip(got, wanted):
        assert _values_match(mine, theirs), f"{mine} != {theirs}"
    assert len(got) == len(wanted)


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [value for value in row if isinstance(value, float)]


def _values_match(mine, theirs) -> bool:
    if type(mine) is not type(theirs):
        return False
    if isinstance(mine, float):
        return math.isclose(mine, theirs, rel_tol=1e-11, abs_tol=1e-12)
    if isinstance(mine, tuple | list):
        return len(mine) == len(theirs) and all(map(_values_match, mine, theirs))
    return mine == theirs

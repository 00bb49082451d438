"""Check that each built-in query with a SQL definition returns the same rows as that SQL does in DuckDB."""

import sys
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from logweir.plans import catalogue
from logweir.schemas import ACCESS, CLIENT, ENVELOPE, columns
from logweir.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows, open_duckdb_dataset

QUERIES = catalogue()
DEFINITIONS = {
    name: definition
    for name, query in QUERIES.items()
    if (
        definition := getattr(
            sys.modules[query.__module__], f"{name.upper()}_SQL", None
        )
    )
}

# Per table: the ID column, the nullable columns, and the constant values assigned to a third of the rows to add skew.
_EDGE_CASE_SPECS = {
    "access_events": (
        "access_id",
        columns(ACCESS),
        "'hot' AS request_id, '192.0.2.1' AS ip, 404 AS http_code",
    ),
    "client_events": ("client_event_id", columns(CLIENT), "'hot' AS request_id"),
    "labelled_requests": ("sample_id", columns(ACCESS), "'' AS user_agent"),
    "log_envelopes": (
        "envelope_id",
        columns(ENVELOPE),
        "['client', NULL, 'access'] AS tags",
    ),
    "log_lines": ("line_id", [], "upper(log_tag) AS log_tag"),
    "topic_records": ("record_id", ["payload"], "'raw' AS topic"),
}


@pytest.fixture(scope="module")
def recording(data_dir, tmp_path_factory) -> Path:
    """Write the smallest dataset plus two synthetic copies of its traffic: one with nulls, one with hot keys."""
    output_dir = tmp_path_factory.mktemp("recording")
    connection = open_duckdb_dataset(data_dir / "sf0.001")
    for table in SCHEMAS:
        select_sql = f"FROM {table}"
        if table in _EDGE_CASE_SPECS:
            id_column, nullable_columns, hot_key_exprs = _EDGE_CASE_SPECS[table]
            null_exprs = "".join(
                f", if(hash({id_column}, '{name}') % 9 = 0, NULL, {name}) AS {name}"
                for name in nullable_columns
            )
            select_sql += f" UNION ALL SELECT * REPLACE (-{id_column} AS {id_column}{null_exprs}) FROM {table}"
            select_sql += f" UNION ALL SELECT * REPLACE ({id_column} + 1000000 AS {id_column}, {hot_key_exprs}) FROM {table}"
        connection.sql(f"COPY ({select_sql}) TO '{output_dir}/{table}.parquet'")
    return output_dir


@pytest.fixture(scope="module")
def comparisons(request, spark, recording) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""

    def compare(name: str) -> None:
        assert_same_rows(
            QUERIES[name](spark, str(recording)),
            open_duckdb_dataset(recording).sql(DEFINITIONS[name]),
        )

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare, name) for name in selected}
    pool.shutdown(cancel_futures=True)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()

"""Predefined queries that run the operators and jobs on a recorded dataset (see ``sources.tables``).

Each query takes a SparkSession and the dataset directory and returns a DataFrame. Jobs write to a new directory
under ``spark.checkpoint.dir``, and their output is read back from there. Queries that can be expressed in SQL
have a matching DuckDB statement, ``<NAME>_SQL``, that serves as a simple reference implementation.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_AREAS = (
    "parsing",
    "ingestion",
    "topics",
    "popularity",
    "popularity_streams",
    "latency",
    "latency_streams",
    "training",
    "detection",
    "results",
    "dashboard",
    "monitoring",
    "deployments",
)


def catalogue() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = [import_module(f"{__name__}.{module_name}") for module_name in _AREAS]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }

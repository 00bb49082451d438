"""Tag-based envelope routing. Tags must match exactly; order, duplicates and nulls are ignored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    explode,
    lit,
    size,
    when,
)

UNROUTED = "unrouted"


def route_by_tag(envelopes: DataFrame, tag: str) -> DataFrame:
    """Return the envelopes that have the given tag."""
    return envelopes.filter(array_contains("tags", tag))


def assign_routes(envelopes: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Return one row per envelope and ``route``: each matching tag, or ``unrouted`` if none match."""
    matched_tags = array_intersect(
        lit([tag for tag in tags if tag != UNROUTED]), "tags"
    )
    routes = when(size(matched_tags) > 0, matched_tags).otherwise(array(lit(UNROUTED)))
    return envelopes.withColumn("route", explode(routes))

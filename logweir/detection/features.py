"""Numeric request features, shared by classifier training and scoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack

from logweir.functions.text import prefix_code

TREE_FEATURES = ("ts_ms", "method_code", "http_code", "agent_code")
# A deployed model only scores traffic newer than its training data, so splitting on the timestamp cannot help.
TIMELESS_FEATURES = ("method_code", "http_code", "agent_code")
BAYES_FEATURES = ("http_code", "method_code4", "agent_code4")

# Access event columns that the features are derived from.
FEATURE_SOURCES = ("ts_ms", "http_method", "http_code", "user_agent")

# Features that encode a string prefix, as (source column, width, unit). Other features use their column directly.
_PREFIX_CODES = {
    "method_code": ("http_method", 3, "byte"),
    "agent_code": ("user_agent", 3, "byte"),
    "method_code4": ("http_method", 4, "byte"),
    "agent_code4": ("user_agent", 4, "byte"),
    "agent_code_chars": ("user_agent", 3, "char"),
}


def feature(name: str) -> Column:
    """Return the column expression for an access event feature; null if its source column is null."""
    if name not in _PREFIX_CODES:
        return col(name)
    source_col, width, unit = _PREFIX_CODES[name]
    return prefix_code(col(source_col), width, unit)


def tree_feature_column(name: str) -> Column:
    """Round a feature to float32 for tree split comparisons. This reduces timestamp precision to about two minutes."""
    # Adding zero stops Catalyst from collapsing the two casts into one, which would skip the rounding.
    return (feature(name).cast("float") + lit(0).cast("float")).cast("double")


def build_features(
    access: DataFrame, names: Sequence[str] = TREE_FEATURES
) -> DataFrame:
    """Add a column for each named feature."""
    return access.withColumns({name: feature(name) for name in names})


def has_features(names: Sequence[str]) -> Column:
    """Return a predicate that is true when all source columns of the named features are non-null."""
    source_cols = (
        _PREFIX_CODES[name][0] if name in _PREFIX_CODES else name for name in names
    )
    return F.expr(
        " AND ".join(f"{source_col} IS NOT NULL" for source_col in source_cols)
    )


def unpivot_features(
    access: DataFrame, names: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format, with one (``feature``, ``feature_value``) row per event and feature."""
    stack_args = (
        expr for name in names for expr in (lit(name), feature(name).cast("bigint"))
    )
    return access.select(
        *passthrough_cols,
        stack(lit(len(names)), *stack_args).alias("feature", "feature_value"),
    )

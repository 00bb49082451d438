"""SparkSession creation and configuration helpers."""

import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.RLock()
# Maps (session ID, config key) to the original value followed by the active overrides, oldest first.
_overrides: dict[tuple[int, str], list[str | None]] = {}


def build_session(
    app_name: str = "logweir",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on its settings, so any session works."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings and restore them afterwards, even if scopes overlap across threads."""
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_setting(spark, key, value))
        yield


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    with _settings_lock:
        previous_values = _overrides.get((id(spark), key)) or [
            spark.conf.get(key, None)
        ]
        spark.conf.set(key, value)
        _overrides[id(spark), key] = [*previous_values, value]
    try:
        yield
    finally:
        with _settings_lock:
            original, *active_overrides = _overrides.pop((id(spark), key))
            active_overrides.remove(value)
            if active_overrides:
                _overrides[id(spark), key] = [original, *active_overrides]
            if (
                restored := active_overrides[-1] if active_overrides else original
            ) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, restored)


@contextmanager
def scoped_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. Holds the settings lock, so keep the block short."""
    with _settings_lock:
        unset = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        with scoped_settings(spark, unset):
            yield


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from parameter or model rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def materialize_result(df: DataFrame) -> DataFrame:
    """Collect a small, fixed-size result into a new DataFrame that no longer depends on its source tables."""
    return create_small_dataframe(
        df.sparkSession, df.collect(), df.schema.toNullable().toDDL()
    )

"""Test data builders. All IP addresses, IDs, user agents and log lines in the tests are synthetic."""

from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from logweir.detection.tree import Tree
from logweir.schemas import (
    ACCESS,
    CLIENT,
    LABELLED_ACCESS,
    Record,
    columns,
    to_ddl,
    with_ids,
)
from logweir.session import create_small_dataframe
from logweir.storage import Folder

# 2024-01-10 00:00:00 UTC, aligned to window, hour and day boundaries.
T0 = 1_704_844_800_000

TRUSTED_USER_AGENT = "Own Client/1.0"

_EVENT_DEFAULTS = {
    "ip": "192.0.2.1",
    "http_method": "GET",
    "url_path": "/a",
    "http_code": 200,
    "user_agent": TRUSTED_USER_AGENT,
}

# Status codes up to 300 are benign. For user agents sorting up to "O...", 301-403 is a tie and higher codes are flagged.
SMALL_TREE = Tree(
    [
        (1, 0, 0, "always", 0.0, 0, 0),
        (2, 1, 0, "http_code", 300.5, 10, 0),
        (3, 1, 1, "agent_code", 5_242_880.0, 0, 0),
        (4, 3, 0, "http_code", 403.5, 2, 2),
        (5, 3, 1, "always", 0.0, 1, 3),
        (6, 1, 2, "always", 0.0, 0, 4),
    ]
)


def request(request_id: str | None = "r", at: int | None = 0, **fields) -> dict:
    """Build an access event ``at`` milliseconds after ``T0``."""
    return {**_EVENT_DEFAULTS, **answer(request_id, at), **fields}


def answer(request_id: str | None, at: int | None) -> dict:
    """Build a client event ``at`` milliseconds after ``T0``."""
    return {"request_id": request_id, "ts_ms": None if at is None else T0 + at}


def access_frame(spark: SparkSession, events: list[dict]) -> DataFrame:
    return _make_events_df(spark, with_ids(ACCESS, "access_id"), events)


def client_frame(spark: SparkSession, events: list[dict]) -> DataFrame:
    return _make_events_df(spark, with_ids(CLIENT, "client_event_id"), events)


def make_samples_df(spark: SparkSession, events: list[dict]) -> DataFrame:
    return _make_events_df(spark, with_ids(LABELLED_ACCESS, "sample_id"), events)


def texts(
    spark: SparkSession, values: list[str | None], col_name: str = "message"
) -> DataFrame:
    return create_small_dataframe(
        spark, [(value,) for value in values], f"{col_name} string"
    )


def rows(df: DataFrame, *col_names: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only ``col_names``."""
    collected = [
        tuple(row) for row in (df.select(*col_names) if col_names else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def make_access_line(
    request_id: str,
    at: int = 0,
    path: str = "/a",
    status: int = 200,
    user_agent: str = TRUSTED_USER_AGENT,
) -> str:
    timestamp = f"{_offset_to_datetime(at):%d/%b/%Y:%H:%M:%S}.{at % 1000:03d} +0000"
    return f'192.0.2.1 - {request_id} [{timestamp}] "GET {path} HTTP/1.1" {status} 17 "" "{user_agent}"'


def make_client_line(request_id: str, at: int = 0) -> str:
    timestamp = f"{_offset_to_datetime(at):%d.%m.%Y %H:%M:%S}.{at % 1000:03d}"
    return f"{timestamp} org.example.app main INFO: user={request_id} resource=/a"


def write_lines(folder: Folder, filename: str, lines: list[str]) -> Folder:
    """Atomically write a text file to the folder, as a log collector would."""
    target_path = Path(folder.path, filename)
    target_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = target_path.with_name(f".{target_path.name}")
    temp_path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    temp_path.rename(target_path)
    return folder


class EventStreamSource:
    """File-based streaming source that tests feed incrementally with access or client events."""

    def __init__(self, folder: Folder, build_df=access_frame):
        self.folder = folder.create()
        self._build = build_df

    def deliver(self, *events: dict) -> None:
        self._build(self.folder.spark, list(events)).coalesce(1).write.mode(
            "append"
        ).parquet(self.folder.path)

    def stream(self) -> DataFrame:
        spark = self.folder.spark
        return spark.readStream.schema(self._build(spark, []).schema).parquet(
            self.folder.path
        )


def _make_events_df(
    spark: SparkSession, schema: Record, events: list[dict]
) -> DataFrame:
    rows_with_ids = [
        (row_id, *map(event.get, columns(schema)[1:]))
        for row_id, event in enumerate(events, start=1)
    ]
    return create_small_dataframe(spark, rows_with_ids, to_ddl(schema))


def _offset_to_datetime(at: int) -> datetime:
    return datetime.fromtimestamp((T0 + at) // 1000, UTC)

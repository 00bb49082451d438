"""Expressions for epoch-millisecond timestamps, independent of the system and session time zones."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    struct,
    timestamp_add,
    to_csv,
    to_utc_timestamp,
    try_to_timestamp,
    unix_millis,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

WINDOW_MS = 15 * SECOND_MS

# Inclusive bounds of the years 1 to 9999.
VALID_EPOCH_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)


class TimeFormat(NamedTuple):
    """A datetime pattern with a strict validation regex (``shape``), since Spark's parser is more lenient."""

    pattern: str
    shape: str
    has_offset: bool


ACCESS_TIME = TimeFormat(
    "d/MMM/yyyy:HH:mm:ss[.SSS] Z",
    r"\d\d?/[A-Za-z]{3}/\d{4}:\d\d:\d\d:\d\d(?:\.\d{3})? [+-]\d{4}",
    True,
)
CLIENT_TIME = TimeFormat(
    "dd.MM.yyyy HH:mm:ss.SSS", r"\d\d\.\d\d\.\d{4} \d\d:\d\d:\d\d\.\d{3}", False
)
SHIPPING_TIME = TimeFormat(
    "yyyy-MM-dd'T'HH:mm:ss.SSSX", r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z", True
)
DUMP_TIME = TimeFormat(
    "yyyy-MM-dd HH:mm:ss.SSSSSSZ",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}[+-]\d{4}",
    True,
)


def parse_log_time_millis(
    text: Column, time_format: TimeFormat, zone: str = "UTC"
) -> Column:
    """Parse a log timestamp to epoch milliseconds, returning null if it is invalid for the format.

    Formats without an offset are read as wall-clock time in ``zone``. A time in a gap or overlap, such as
    at a DST transition, uses the offset in effect before the transition.
    """
    if time_format.has_offset:
        timestamp = try_to_timestamp(text, lit(time_format.pattern))
    else:
        wall_clock = try_to_timestamp(
            concat(text, lit("Z")), lit(f"{time_format.pattern}X")
        )
        timestamp = wall_clock if zone == "UTC" else to_utc_timestamp(wall_clock, zone)
    return when(text.rlike(rf"\A{time_format.shape}\z"), unix_millis(timestamp))


def format_shipping_time(timestamp: Column) -> Column:
    """Format a timestamp in the ISO 8601 form used by envelopes, e.g. ``2025-03-09T22:42:16.335Z``."""
    epoch = expr("timestamp_ntz'1970-01-01 00:00:00'")
    wall_clock = timestamp_add("MILLISECOND", unix_millis(timestamp), epoch)
    return to_csv(
        struct(wall_clock), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}
    )


def period_start(ms: Column, length_ms: int | Column) -> Column:
    """Return the start of the epoch-aligned period containing the timestamp."""
    return ms - pmod(ms, lit(length_ms))


def period_index(ms: Column, length_ms: int) -> Column:
    """Return the number of periods since the epoch, rounded down."""
    return call_function("div", period_start(ms, length_ms), lit(length_ms))


def window_end(ms: Column, size_ms: int = WINDOW_MS) -> Column:
    """Return the exclusive end of the tumbling window containing the timestamp."""
    return period_start(ms, size_ms) + size_ms


def epoch_day(ms: Column) -> Column:
    """Return days since 1970-01-01 in UTC, or null outside ``VALID_EPOCH_RANGE_MS``."""
    return when(ms.between(*VALID_EPOCH_RANGE_MS), period_index(ms, DAY_MS).cast("int"))


def utc_date(ms: Column) -> Column:
    return date_from_unix_date(epoch_day(ms))


def utc_hour(ms: Column) -> Column:
    return when(
        ms.between(*VALID_EPOCH_RANGE_MS),
        period_index(pmod(ms, lit(DAY_MS)), HOUR_MS).cast("int"),
    )


def window_key_columns(end_ms: Column) -> tuple[Column, Column]:
    """Return a result row's ``window_date`` and ``window_end_ms``. A window ending at midnight gets the new date."""
    return utc_date(end_ms).alias("window_date"), end_ms.alias("window_end_ms")


def latency_millis(server_ms: Column, client_ms: Column) -> Column:
    """Return the time from the server's log entry to the client's. Clock skew can make it negative."""
    return client_ms - server_ms

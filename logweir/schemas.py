"""Topic record schemas: column names, JSON field names and data types."""

from collections.abc import Iterable
from typing import NamedTuple


class Field(NamedTuple):
    column: str
    json_name: str
    type: str


Record = tuple[Field, ...]

# A web server access log event. The "user" field identifies a request, not a person.
ACCESS: Record = (
    Field("ip", "ip", "string"),
    Field("request_id", "user", "string"),
    Field("ts_ms", "timestamp", "bigint"),
    Field("http_method", "method", "string"),
    Field("url_path", "path", "string"),
    Field("http_version", "httpVersion", "string"),
    Field("http_code", "httpCode", "int"),
    Field("body_bytes", "bytes", "int"),
    Field("referer", "referer", "string"),
    Field("user_agent", "userAgent", "string"),
)

# The access schema with every field kept as the raw string from the log.
ACCESS_TEXT: Record = tuple(
    Field(
        "time_text" if field.column == "ts_ms" else field.column,
        field.json_name,
        "string",
    )
    for field in ACCESS
)

# A client log event, written when the response to a request is received.
CLIENT: Record = (
    Field("ts_ms", "timestamp", "bigint"),
    Field("java_file", "javaFile", "string"),
    Field("thread_name", "thread", "string"),
    Field("log_level", "logLevel", "string"),
    Field("request_id", "user", "string"),
    Field("resource_path", "resource", "string"),
)

# A log shipper envelope: a raw log line and its source metadata.
ENVELOPE: Record = (
    Field("shipped_at", "@timestamp", "string"),
    Field("tags", "tags", "array<string>"),
    Field("envelope_version", "@version", "string"),
    Field("message", "message", "string"),
    Field("file_path", "path", "string"),
    Field("host_name", "host", "string"),
)

# The envelope schema for consumers that do not support field names starting with "@".
PLAIN_ENVELOPE: Record = tuple(
    field._replace(json_name=field.json_name.removeprefix("@")) for field in ENVELOPE
)

LABELLED_ACCESS: Record = (*ACCESS, Field("malicious", "malicious", "int"))


def columns(record: Record) -> list[str]:
    """Return the schema's column names in order."""
    return [field.column for field in record]


def to_ddl(record: Record) -> str:
    """Return the schema as a DDL string."""
    return ", ".join(f"{field.column} {field.type}" for field in record)


def only(record: Record, column_names: Iterable[str]) -> Record:
    """Prune the schema to the given columns so that unused fields are not decoded."""
    fields_by_column = {field.column: field for field in record}
    return tuple(fields_by_column[name] for name in column_names)


def with_ids(record: Record, *id_columns: str) -> Record:
    """Prepend bigint ID fields to the schema for tracing records back to their source."""
    return (*(Field(name, name, "bigint") for name in id_columns), *record)

"""Fuzz the parsers with randomly corrupted synthetic lines and compare them with pure Python reference parsers."""

import json
import random
import re
from datetime import UTC, datetime, timedelta

import pytest

from logweir.operators import parsing
from logweir.schemas import ACCESS, CLIENT, Field, columns
from logweir.sources.topics import parse_json_records
from tests.builders import texts

ACCESS_LINE = r'::1 - r1 [29/Feb/2024:23:59:30.250 +0100] "GET /a[0]?b=é HTTP/1.1" 200 2147483647 "a\"b" "Bot/1 (x)"'
CLIENT_LINE = "29.02.2024 23:59:30.250 org.app main INFO: user=r-1 resource=/a?b=é"
PAYLOAD = r'{"ip": "\"}", "timestamp": 17, "httpCode": 200, "bytes": 2147483647, "x": {"bytes": [1]}, "httpCode": 7}'


def generate_corrupted_variants(text: str, count: int = 20_000) -> list[str]:
    rng, variants = random.Random(7), {text}
    for _ in range(count):
        variant = text
        for _ in range(rng.choice([1, 1, 2, 3])):
            position = rng.randrange(len(variant) + 1)
            replacement = rng.choice(["", "", *' \t\n\u00a0"\\[]{}/=:,.+-$019aZ_😀'])
            variant = (
                variant[:position]
                + replacement
                + variant[position + rng.choice([0, 1, 1, 4, 10]) :]
            )
        variants.add(variant)
    return sorted(variants)


def parse_epoch_millis(text: str, regex: str, pattern: str) -> int:
    timestamp = datetime.strptime(re.fullmatch(regex, text, re.ASCII)[0], pattern)
    if abs(timestamp.utcoffset()) > timedelta(hours=18):
        raise ValueError(text)
    return (timestamp - datetime.fromtimestamp(0, UTC)) // timedelta(milliseconds=1)


def parse_access_time(text: str) -> int:
    pattern = "%d/%b/%Y:%H:%M:%S.%f %z" if "." in text else "%d/%b/%Y:%H:%M:%S %z"
    return parse_epoch_millis(
        text, r"\d\d?/\w{3}/\d{4}(:\d\d){3}(\.\d{3})? [+-]\d{4}", pattern
    )


def parse_client_time(text: str) -> int:
    return parse_epoch_millis(
        text + "Z", r"(\d\d\.){2}\d{4} \d\d:\d\d:\d\d\.\d{3}Z", "%d.%m.%Y %H:%M:%S.%f%z"
    )


def int32(text: str) -> int:
    number = int(re.fullmatch(r"[+-]?[0-9]+", text)[0])
    if not -(2**31) <= number < 2**31:
        raise ValueError(text)
    return number


def access_by_layout(line: str) -> tuple:
    regex = r'(\S+) \S+ (\S+) \[([^]]+)] "([^"]*)" (\d+) (\d+|-) "((?:\\.|[^"\\])*)" "((?:\\.|[^"\\])*)"'
    ip, request_id, timestamp, request, status, size, *quoted_fields = re.match(
        regex, line, re.ASCII | re.DOTALL
    ).groups()
    request_parts = re.fullmatch(
        r"(\w+) (\S+)(?: HTTP/([\d.]+))?|.*", request, re.ASCII | re.DOTALL
    ).groups()
    int_fields = int32(status), None if size == "-" else int32(size)
    return (
        ip,
        request_id,
        parse_access_time(timestamp),
        *request_parts,
        *int_fields,
        *(text.replace('"', "") for text in quoted_fields),
    )


def client_by_layout(line: str) -> tuple:
    timestamp, *rest = re.match(
        r"(\S+ \S+) (\S+) (\w+) (\w+): user=([\w.-]+) resource=(/\S*)", line, re.ASCII
    ).groups()
    return parse_client_time(timestamp), *rest


def access_by_position(line: str) -> tuple:
    fields = re.sub(r'["\[\]]', "", line).split(" ")
    ts_ms = parse_access_time(" ".join(fields[3:5]))
    int_fields = map(int32, fields[8:10])
    return (
        fields[0],
        fields[2],
        ts_ms,
        *fields[5:8],
        *int_fields,
        fields[10],
        line.split('"')[5],
    )


def client_by_position(line: str) -> tuple:
    day, time, logger, thread, level, user, resource, *_ = line.split(" ")
    values = (re.match(r"[^=]*=([^=]+)", field)[1] for field in (user, resource))
    return (
        parse_client_time(f"{day} {time}"),
        logger,
        thread,
        level.replace(":", ""),
        *values,
    )


def json_record(payload: str) -> tuple:
    def coerce_value(field: Field, value):
        if field.type == "string":
            return (
                value
                if value is None or isinstance(value, str)
                else json.dumps(value, separators=(",", ":"))
            )
        limit = 2**31 if field.type == "int" else 2**63
        return value if type(value) is int and -limit <= value < limit else None

    record = json.loads(payload)
    return tuple(coerce_value(field, record.get(field.json_name)) for field in ACCESS)


def parse_valid_lines(parser, lines: list[str]) -> dict[str, tuple]:
    parsed = {}
    for line in lines:
        try:
            parsed[line] = parser(line)
        except (AttributeError, IndexError, TypeError, ValueError):
            continue
    assert 0.05 < len(parsed) / len(lines) < 0.95
    return parsed


@pytest.mark.parametrize(
    ("parse", "read", "intact", "record"),
    [
        (parsing.parse_access_log, access_by_layout, ACCESS_LINE, ACCESS),
        (parsing.parse_client_log, client_by_layout, CLIENT_LINE, CLIENT),
        (parsing.parse_access_positional, access_by_position, ACCESS_LINE, ACCESS),
        (parsing.parse_client_positional, client_by_position, CLIENT_LINE, CLIENT),
    ],
    ids=["access layout", "client layout", "access positions", "client positions"],
)
def test_log_parsers_match_reference(spark, parse, read, intact, record):
    lines = generate_corrupted_variants(intact)
    events = parse(texts(spark, lines), on_error="drop").select(
        "message", *columns(record)
    )
    assert {event[0]: event[1:] for event in events.collect()} == parse_valid_lines(
        read, lines
    )


def test_json_decoder_matches_reference(spark):
    payloads = generate_corrupted_variants(PAYLOAD)
    records = parse_json_records(
        texts(spark, payloads, "payload"), ACCESS, keep=["payload"]
    )
    assert {record[0]: record[1:] for record in records.collect()} == parse_valid_lines(
        json_record, payloads
    )

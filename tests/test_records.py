"""Tests for JSON record encoding, decoding and validation. All payloads, including the corrupt ones, are synthetic."""

import json
from datetime import date

from logweir.operators.records import validate_records, decode_records, encode_record
from logweir.schemas import ACCESS, Field, columns
from logweir.session import create_small_dataframe
from tests.builders import access_frame, request, rows, texts

RECORD = (
    Field("text", "s", "string"),
    Field("number", "n", "int"),
    Field("tags", "@t", "array<string>"),
)


def decoded(spark, payloads, column: str) -> dict:
    return dict(
        decode_records(texts(spark, list(payloads), "payload"), RECORD)
        .select("payload", column)
        .collect()
    )


def test_is_object_requires_single_well_formed_json_object(spark):
    objects = [
        "{}",
        ' {"s": "}"} ',
        '{"x": {"y": [1]}}',
        '{"n": "one"}',
        '{"_unreadable": "x"}',
    ]
    non_objects = [
        None,
        "",
        " ",
        "null",
        "42",
        '"s"',
        "[]",
        "[{}]",
        '{"s": "a"',
        "{'s': 1}",
        '{"n": NaN}',
        '{"n": 01}',
    ]
    trailing_content = [
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},0]",
        "{}}",
        '{"n": "one"} x',
    ]
    expected = dict.fromkeys(objects, True) | dict.fromkeys(
        non_objects + trailing_content, False
    )
    assert decoded(spark, expected, "is_object") == expected


def test_integer_fields_accept_only_in_range_integers(spark):
    invalid_values = [
        '"7"',
        '""',
        "7.0",
        "7e0",
        "2147483648",
        "1" + "0" * 50,
        "true",
        "null",
        "[7]",
        '7, "n": "x"',
    ]
    expected = {f'{{"n": {value}}}': None for value in invalid_values}
    expected |= {
        '{"n": -7}': -7,
        '{"n": "x", "n": 8}': 8,
        '{"N": 7}': None,
        '{"x": {"n": 7}}': None,
    }
    assert decoded(spark, expected, "number") == expected


def test_string_fields_decode_other_types_as_json_text(spark):
    expected = {
        '{"s": 1.1}': "1.1",
        '{"s": true}': "true",
        '{"s": {"a":[1]}}': '{"a":[1]}',
        '{"s": null}': None,
        '{"s": "a", "s": ""}': "",
        r'{"s": "\u00e9\n"}': "é\n",
        '{"n": {"deep": [1]}, "s": "kept"}': "kept",
    }
    assert decoded(spark, expected, "text") == expected


def test_raw_json_text_is_preserved(spark):
    values = [
        "1.10",
        "1e3",
        "-0",
        "12345678901234567890.5",
        "1e999",
        "7" * 1_200,
        '[1.0, {"a": "],:", "a": 2E0}]',
    ]
    expected = {
        f'{{"x": {{"s": 0}}, "\\u0073" : {value}\n, "n": 1}}': value for value in values
    }
    assert decoded(spark, expected, "text") == expected


def test_invalid_value_does_not_affect_other_fields(spark):
    violations_by_value = {'{"a": 1, "a": 2}': [("n", "wrong_type")], "7" * 1_200: []}
    expected = {
        f'{{"s": "kept", "n": {value}, "@t": []}}': violations
        for value, violations in violations_by_value.items()
    }
    assert decoded(spark, expected, "text") == dict.fromkeys(expected, "kept")
    assert decoded(spark, expected, "number") == dict.fromkeys(expected)
    validated_df = validate_records(
        texts(spark, list(expected), "payload").selectExpr("*", "'t' AS topic"),
        {"t": RECORD},
    )
    assert dict(rows(validated_df, "payload", "violations")) == expected


def test_malformed_payloads_decode_to_null_fields(spark):
    payloads = [
        '{"s": "a"} x',
        '{"s": "a"}{}',
        '{"s": "a", "n": 1',
        '{"s": "a", "n": "one"}]',
    ]
    assert decoded(spark, payloads, "text") == dict.fromkeys(payloads)


def test_date_and_string_fields_decode_independently_on_type_mismatch(spark):
    payloads = ['{"d": "2025-03-07", "s": 1.10}', '{"d": [7], "s": "kept"}']
    decoded_df = decode_records(
        texts(spark, payloads, "payload"), (*RECORD, Field("day", "d", "date"))
    )
    assert rows(decoded_df, "text", "day") == [
        ("1.10", date(2025, 3, 7)),
        ("kept", None),
    ]


def test_array_fields_accept_only_arrays(spark):
    expected = {
        '{"@t": ["b", null, "b", 1]}': ["b", None, "b", "1"],
        '{"@t": []}': [],
        '{"@t": "[\\"a\\"]"}': None,
    }
    assert decoded(spark, expected, "tags") == expected


def test_encode_decode_round_trip(spark):
    edge_case_event = request(
        url_path='"\\\t\n\x00 é😀', referer="", body_bytes=2**31 - 1
    )
    events_df = access_frame(spark, [edge_case_event, edge_case_event, {}])
    payloads_df = events_df.select(encode_record(ACCESS).alias("payload"))
    assert list(json.loads(payloads_df.first()[0])) == [
        field.json_name for field in ACCESS
    ]
    assert rows(decode_records(payloads_df, ACCESS), *columns(ACCESS)) == rows(
        events_df, *columns(ACCESS)
    )


def test_validate_records_reports_schema_violations(spark):
    type_violations = [("s", "wrong_type"), ("n", "wrong_type"), ("@t", "wrong_type")]
    expected = {
        '{"s": "", "n": 1, "@t": [], "extra": 1}': [],
        '{"s": "", "n": 12345678901234567890, "@t": ["a"]}': [],
        '{"s": "", "n": -1' + "0" * 50 + ', "@t": ["a"]}': [],
        '{"s": 1, "n": "1", "@t": "a"}': type_violations,
        '{"s": null, "n": null, "@t": null}': type_violations,
        '{"s": [], "n": 1.0, "@t": ["a", null]}': type_violations,
        '{"S": "", "n": 1e2, "@t": [1]}': [("s", "missing"), *type_violations[1:]],
        "[]": [("", "not_object")],
        None: [("", "not_object")],
    }
    records = [("known", payload) for payload in expected] + [("foreign", "junk")]
    validated_df = validate_records(
        create_small_dataframe(spark, records, "topic string, payload string"),
        {"known": RECORD},
    )
    assert {
        row.payload: [tuple(violation) for violation in row.violations]
        for row in validated_df.collect()
    } == expected

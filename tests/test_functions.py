from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, size, timestamp_millis, when

from logweir.functions import times
from logweir.functions.chance import random_bucket, is_sampled
from logweir.functions.text import (
    extract_leading_groups,
    page_of,
    path_section,
    prefix_code,
    strict_date,
    strict_int,
)
from logweir.session import create_small_dataframe
from tests.builders import T0, texts


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected: dict) -> None:
        result_df = texts(spark, list(expected), "text").select(
            "text", column_fn(col("text"))
        )
        assert dict(result_df.collect()) == expected

    return assert_outputs


def test_path_section(check):
    default_cases = dict.fromkeys([None, "", "/", "//", "*", "a", "a/"], "default")
    section_cases = {
        "/a": "a",
        "/a/": "a",
        "/A/1": "A",
        "a/b": "b",
        "/a?x=1": "a?x=1",
        "/ü ö/x": "ü ö",
        "/\n": "\n",
    }
    check(
        path_section, default_cases | section_cases | {"//x": "", "http://host/a": ""}
    )


def test_page_of(check):
    check(page_of, {"/a?x=1?y": "/a", "/a": "/a", "?x": "", None: None})


@pytest.mark.parametrize("width", [1, 3, 4, 7])
def test_prefix_code_reads_bytes_as_big_endian_integer(check, width):
    samples = ["GET", "DELETE", "-", "", " ", "éab", "😀😀", "\x00\x00a"]
    expected = {text: int.from_bytes(text.encode()[:width]) for text in samples}
    check(lambda text: prefix_code(text, width), expected | {None: None})


def test_prefix_code_in_char_mode_is_null_above_seven_bytes(check):
    check(
        lambda text: prefix_code(text, 3, "char"),
        {"éab!": 3282657634, "GET": 4670804, "日本語": None, "": 0},
    )


@pytest.mark.parametrize("arguments", [(0,), (8,), (3, "word")])
def test_prefix_code_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        prefix_code(lit("GET"), *arguments)


def test_strict_conversions(check):
    invalid_cases = dict.fromkeys(["2147483648", " 1", "1\n", "1.0", "-", "", "١"])
    check(
        strict_int,
        invalid_cases | {"+7": 7, "-2147483648": -(2**31), "0000000000012": 12},
    )
    check(
        strict_date,
        {
            "2024-02-29": date(2024, 2, 29),
            "2023-02-29": None,
            "2024-2-9": None,
            "2024-02-09 x": None,
        },
    )


def test_extract_leading_groups_handles_multiline_text(check):
    def extract_groups(text):
        groups = extract_leading_groups(text, r"(\w+)=([^;]*)(!)?;", 3)
        return when(size(groups) == 3, groups)

    check(
        extract_groups,
        {
            "a=$1;x": ["a", "$1", ""],
            "a=b\nc;\n": ["a", "b\nc", ""],
            " a=b;": None,
            "x\ny\nz": None,
        },
    )


def test_parses_access_time(check):
    ts_ms = 1_704_448_801_250
    valid_cases = {
        "5/Jan/2024:10:00:01.250 +0000": ts_ms,
        "05/JAN/2024:12:00:01.250 +0200": ts_ms,
        "5/jan/2024:06:30:01 -0330": ts_ms - 250,
    }
    invalid_cases = [
        "30/Feb/2024:10:00:01.250 +0000",
        "5/Mrz/2024:10:00:01.250 +0000",
        "5/Jan/2024:24:00:00.000 +0000",
        "5/Jan/2024:10:00:01.25 +0000",
        "5/Jan/2024:10:00:01.250",
    ]
    check(
        lambda text: times.parse_log_time_millis(text, times.ACCESS_TIME),
        valid_cases | dict.fromkeys(invalid_cases),
    )


def test_dst_transitions_use_earlier_offset(check):
    dst_gap = "10.03.2024 02:30:00.000"
    dst_overlap = "03.11.2024 01:30:00.000"
    expected = {
        dst_gap: 1_710_055_800_000,
        dst_overlap: 1_730_611_800_000,
        "31.04.2024 00:00:00.000": None,
    }
    check(
        lambda text: times.parse_log_time_millis(
            text, times.CLIENT_TIME, "America/New_York"
        ),
        expected,
    )


def test_dump_time_is_truncated_to_milliseconds(check):
    check(
        lambda text: times.parse_log_time_millis(text, times.DUMP_TIME),
        {"2024-01-10 01:00:00.001999+0100": T0 + 1},
    )


def test_shipping_time_round_trips_in_utc(spark):
    text = times.format_shipping_time(timestamp_millis(lit(T0 + 7)))
    actual = (
        spark.range(1)
        .select(text, times.parse_log_time_millis(text, times.SHIPPING_TIME))
        .first()
    )
    assert tuple(actual) == ("2024-01-10T00:00:00.007Z", T0 + 7)


def test_window_ending_at_midnight_uses_next_date(spark):
    timestamps_df = create_small_dataframe(
        spark, [(T0 - 15_001,), (T0 - 1,), (T0,), (-1,)], "ms bigint"
    )
    window_keys_df = timestamps_df.select(
        *times.window_key_columns(times.window_end(col("ms"))),
        times.epoch_day(col("ms")),
    )
    assert [tuple(row) for row in window_keys_df.collect()] == [
        (date(2024, 1, 9), T0 - 15_000, 19731),
        (date(2024, 1, 10), T0, 19731),
        (date(2024, 1, 10), T0 + 15_000, 19732),
        (date(1970, 1, 1), 0, -1),
    ]


def test_bucketing_and_sampling_are_uniform_independent_and_deterministic(spark):
    def draw_samples(num_partitions: int, seed: int) -> list:
        key = col("id")
        random_columns = random_bucket(key, 10, "label", seed), is_sampled(
            key, 0.5, "split", seed
        )
        return [
            tuple(row)
            for row in spark.range(0, 20_000, 1, num_partitions)
            .select(*random_columns)
            .collect()
        ]

    assert draw_samples(1, 1) == draw_samples(5, 1) != draw_samples(1, 2)
    joint_counts = Counter(draw_samples(1, 1))
    assert len(joint_counts) == 20
    assert all(880 < count < 1120 for count in joint_counts.values())

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm.repeated_spans import remove_repeated_spans
from logweir.llm.suffix_array import build_suffix_arrays
from tests.builders import rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"b", b"ab", b"\x00", b"\xff", b"aab" * 4])
        ).map(b"".join),
        max_size=5,
    )
)
def test_suffix_arrays_equal_sorted_suffixes(texts):
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + start
            for _, start in sorted((text[start:], start) for start in range(len(text)))
        ]
        offset += len(text)
    lengths = np.array([len(text) for text in texts], np.int64)
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), lengths).tolist()
        == expected
    )


def brute_force_repeated_spans(given_rows: list[tuple], width: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in given_rows]
    min_doc_id_by_span = {}
    results = []
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - width + 1):
            min_doc_id_by_span.setdefault(data[start : start + width], doc_id)
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and min_doc_id_by_span[data[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = b"x" * width
        deduped = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                deduped,
            )
        )
    return sort_rows(results)


def test_matches_brute_force_on_repeated_passages_and_edge_cases(spark):
    passage = generate_text(1, 70)
    line = generate_text(2, 14)
    given_rows = [
        *EDGE_CASE_ROWS,
        (1, passage),
        (2, f"#{passage[:49]}#{passage[100:150]}#{passage[200:250]}{passage[300:350]}"),
        (3, "é" * 40),
        (4, "©" + "é" * 30),
        (5, "ab" * 6_000),
        (6, "ba" * 9_000),
        (7, generate_text(7, 20) * 3),
        (999, EDGE_CASE_ROWS[3][1][1_000:60_000]),
        # Repeat one line with different surrounding text, enough times to fill several batches.
        *(
            (
                100 + n,
                f"{generate_text(100 + n, 9, 4)} {line} {generate_text(500 + n, 9, 4)}",
            )
            for n in range(400)
        ),
    ]
    result_df = remove_repeated_spans(
        documents(spark, given_rows), block_bytes=30_000, batch_bytes=20_000
    )
    assert rows(result_df) == brute_force_repeated_spans(given_rows, 50)


@pytest.mark.parametrize("width", [1, 7, 19])
def test_custom_widths_match_brute_force_on_repetitive_random_text(spark, width):
    rng = random.Random(width)
    given_rows = [
        (rng.randrange(60), "".join(rng.choices("aaab", k=rng.randrange(200))))
        for _ in range(80)
    ]
    result_df = remove_repeated_spans(
        documents(spark, given_rows), width, batch_bytes=6_000
    )
    assert rows(result_df) == brute_force_repeated_spans(given_rows, width)


@pytest.mark.parametrize(
    "given_rows",
    [[], [(1, None), (2, generate_text(1, 50))]],
    ids=["no rows", "no repeats"],
)
def test_input_without_repeated_spans(spark, given_rows):
    tables_before = spark.catalog.listTables()
    assert rows(
        remove_repeated_spans(documents(spark, given_rows))
    ) == brute_force_repeated_spans(given_rows, 50)
    assert spark.catalog.listTables() == tables_before

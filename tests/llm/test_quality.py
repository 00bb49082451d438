import random
from collections import Counter

from logweir.llm.quality import clean_lines, apply_quality_filters, text_statistics
from tests.builders import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    generate_text,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
REMOVED_LINE_COLUMNS = [
    "n_navigation_lines",
    "n_boilerplate_lines",
    "n_punctuation_lines",
]


def compute_expected_metrics(text: str) -> tuple:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "A ",
        "b\n",
        "\r\n",
        "é\v",
        "#<",
        " ",
        "😀\t",
        "x" * 40 + " ",
        "x" * 39 + "y ",
    ]
    random_rows = [
        (n, "".join(rng.choices(rng.sample(fragments, 3), k=rng.randrange(60))))
        for n in range(300)
    ]
    given_rows = [*EDGE_CASE_ROWS, *random_rows]
    actual = rows(
        text_statistics(documents(spark, given_rows)), "doc_id", *METRIC_COLUMNS
    )
    assert actual == sort_rows(
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text in given_rows
    )


def test_each_rule_removes_matching_lines(spark):
    valid_lines = [
        generate_text(1, 60),
        "",
        'She said: "It costs $5 & no more!"',
        "Call us. 555 0100",
    ]
    valid_lines += ["句子在这里结束。", "Is a > b?"]
    invalid_lines = [
        "Home | News | About us.",
        "Shop » Shoes » Red",
        "We use COOKIES.",
        "No full stop",
        "Buy!!! now### $$$.",
    ]
    (result,) = clean_lines(
        documents(
            spark, [(1, "\n".join(invalid_lines[:2] + valid_lines + invalid_lines[2:]))]
        )
    ).collect()
    assert (result.clean_text, result.kept) == ("\n".join(valid_lines), True)
    assert [result[name] for name in REMOVED_LINE_COLUMNS] == [2, 1, 2]


def test_keeps_long_paragraph_containing_boilerplate_phrase(spark):
    text = f"{generate_text(1, 60)} Their privacy policy was the subject of the trial."
    assert rows(clean_lines(documents(spark, [(1, text)])), "clean_text") == [(text,)]


def test_removed_text_threshold_is_inclusive(spark):
    docs = documents(
        spark, [(1, "Ten chars.\nno period"), (2, "Ten chars.\nno periods")]
    )
    assert rows(clean_lines(docs), "doc_id", "lost_share", "kept") == [
        (1, 0.5, True),
        (2, 11 / 21, False),
    ]


def test_rejects_short_or_repetitive_documents_regardless_of_line_filters(spark):
    def make_text_with_repeated_ngram(n_words: int) -> str:
        return f"a b c d e {generate_text(1, n_words - 10)} a b c d e"

    docs = documents(
        spark,
        list(
            enumerate(
                [
                    generate_text(1, 9),
                    generate_text(1, 10),
                    make_text_with_repeated_ngram(49),
                    make_text_with_repeated_ngram(50),
                ]
            )
        ),
    )
    filter_flags = [
        row[1:]
        for row in rows(apply_quality_filters(docs), "doc_id", "base_failed", "kept")
    ]
    assert filter_flags == [(True, False), (False, True)] * 2


def test_handles_edge_case_rows(spark):
    result_df = apply_quality_filters(
        documents(spark, EDGE_CASE_ROWS).selectExpr(
            "*", "'own' AS kept", "'own' AS n_words"
        )
    )
    assert rows(result_df, "doc_id", "kept") == sort_rows(
        (doc_id, len(text or "") > 100) for doc_id, text in EDGE_CASE_ROWS
    )
    assert_extra_columns_preserved(result_df)
    assert rows(apply_quality_filters(documents(spark, []))) == []

"""Tests for HTML text extraction. All pages, including the malformed ones, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm.html_text import extract_main_text, extract_page_text
from logweir.session import create_small_dataframe
from tests.builders import rows

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower meadow was under water. Nobody was hurt, the mayor said."
SECOND_PARAGRAPH = "Repairs to the footbridge, which was built in wood, will take until spring. A ferry runs meanwhile."
READER_COMMENT = "I walked there last week, and it was dry, sunny and calm. What a change! Thanks, everyone, for helping."
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>Repairs</h2><p>{SECOND_PARAGRAPH}</p><p>Yes.</p>"
ARTICLE = f"Flood {FIRST_PARAGRAPH} Repairs {SECOND_PARAGRAPH} Yes."
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "News, views and more", "Contact")
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>The Daily</h1><p>All the news.</p></header><nav><ul>{LINKS}</ul></nav>
        <main><article><header><h1>Flood</h1><p>By A. Writer</p></header>{BODY}<footer>Filed.</footer></article>
        <section id="comments"><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><p>{READER_COMMENT}</p></aside><form><p>Sign up, please.</p><input></form><footer>{READER_COMMENT}</footer>""",
    "class names": f"""<div class="cookie-banner">{READER_COMMENT}</div><div class="page has-sidebar"><div class="post">
        <h1>Flood</h1><div class="body">{BODY}<div class="adSlot">Buy now, save more.</div></div></div>
        <div id="sidebar"><p>{READER_COMMENT}</p></div><div class="comment-list">{f"<p>{READER_COMMENT}</p>" * 9}</div></div>""",
    "no hints": f"""<div><ul>{LINKS}</ul></div><div><div><h1>Flood</h1>{BODY}</div><div><p>{READER_COMMENT}</p></div>
        <div>{f"<div><b>Reader</b><p>{READER_COMMENT}</p></div>" * 30}</div></div><div>Made by us. Since long.</div>""",
    "meaningless names": f"""<div class="x1"><h1>The Daily</h1><ul>{LINKS}</ul></div>
        <div class="x2"><h2>Flood</h2><div class="x3">{BODY}</div></div><div class="x4"><p>Open daily.</p></div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><h1>Flood</h1>{FIRST_PARAGRAPH}<br><br>Repairs<br>{SECOND_PARAGRAPH}<br>Yes.
        <td>Weather: rain.<tr><td>Made by us.</table>""",
    "flat": f"<div><ul>{LINKS}</ul></div><h1>Flood</h1>{BODY}",
    "wrapped in a form": f"<form><div class=menu>{LINKS}</div><div><h1>Flood</h1>{BODY}</div></form>",
    "unclosed tags": f"""<nav><ul><li>Home<li>News</nav>
        <article><h1>Flood</h1><p><b>{FIRST_PARAGRAPH}<h2>Repairs</h2><p>{SECOND_PARAGRAPH}<p>Yes.""",
    "links inside": f"<article><h1>Flood</h1>{BODY}<ul>{LINKS}</ul></article>",
    "linked title": f"<div><ul>{LINKS}</ul></div><article><h1><a href=/flood>Flood</a></h1>{BODY}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><html><head><title>Flood</title><style>p{}</style><script>a='</p>'</script></head><body>"
    assert extract_page_text(head + LAYOUTS[layout]) == ARTICLE


def test_falls_back_to_ratios_without_title_or_hints():
    page = f"<div><ul>{LINKS}</ul></div><section><p>{FIRST_PARAGRAPH}<p>No.<p>{SECOND_PARAGRAPH}</section><div><div>Made by us</div></div>"
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH} No. {SECOND_PARAGRAPH}"


def test_handles_entities_whitespace_and_inline_markup():
    page = "<p> a&amp;b\n\t&lt;p&gt; &#x1F600;&nbsp;un<i>broken</i><br>line<!-- no --><span hidden>no</span> </p>"
    assert extract_page_text(page) == "a&b <p> 😀 unbroken line"


def test_keeps_both_tag_paths_when_scores_tie():
    assert (
        extract_page_text(
            f"<div><p>{FIRST_PARAGRAPH}</p></div><section><p>{FIRST_PARAGRAPH}</p></section>"
        )
        == f"{FIRST_PARAGRAPH} {FIRST_PARAGRAPH}"
    )


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_page_text("<div>" * 5_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert extract_page_text(f"<p>{FIRST_PARAGRAPH}" * 5_000) == " ".join(
        [FIRST_PARAGRAPH] * 5_000
    )


@pytest.mark.parametrize("rubble", ["<a ", "<!--", "<b>", "</i>", "<script "])
def test_parses_pathological_markup_in_linear_time(rubble):
    assert (
        extract_page_text(f"<i><p>{FIRST_PARAGRAPH}" + "<b>" * 30_000 + rubble * 30_000)
        == FIRST_PARAGRAPH
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>&;/!\"' x.",
                "<p>",
                "</p>",
                "<a>",
                "</a>",
                "<li>",
                "<td>",
                "<h1>",
                "<![",
                "&#9",
            ]
        )
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_very_long_numeric_character_references():
    assert extract_page_text(f"<p>a&#{'9' * 5_000};b &#{'0' * 5_000}65;</p>") == "a�b A"


def test_handles_edge_case_rows(spark):
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav><footer>Bye.</footer>"),
        *[(None, LAYOUTS["flat"])] * 2,
    ]
    pages_df = create_small_dataframe(
        spark, pages, "page_id bigint, html string"
    ).selectExpr("*", "1 AS text", "2 AS computed")
    actual = rows(extract_main_text(pages_df), "page_id", "text", "computed")
    assert actual == [
        (None, ARTICLE, 2),
        (None, ARTICLE, 2),
        (1, "", 2),
        (2, "", 2),
        (3, "", 2),
    ]
    assert rows(extract_main_text(pages_df.limit(0))) == []

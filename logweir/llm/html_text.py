"""Extract the main text of web pages using tag-path ratios.

Article blocks share a few tag paths from the page root, and have more text and punctuation than other blocks. Text
length and punctuation counts are therefore aggregated per path, smoothed across nearby paths in the tree, combined
into one score, and compared with the page's highest score.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logweir.llm.columns import sanitized_text, with_batch_columns
from logweir.llm.html_blocks import HEADINGS, Block, Element, Page

THRESHOLD = 0.6
# Weights applied to a path's ratios across a container boundary, and outside the article element.
_CONTAINER_WEIGHT = 0.25
_OUTSIDE_WEIGHT = 0.02
_PARAGRAPH_CHARS = 80

# Elements that structure text, as opposed to layout containers. Tables may be either.
_TEXT_TAGS = HEADINGS | frozenset("blockquote dd dl dt hgroup li ol p pre ul".split())
_INSET_TAGS = frozenset(
    "caption figcaption figure table tbody td tfoot th thead tr".split()
)
# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs byline comment comments complementary consent "
    "contentinfo cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_PUNCTUATION = re.compile("[.,;:!?…、。，；：！？،؟।]")


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add or replace the ``text`` column with the article extracted from ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a single
    space in document order. Null, empty or boilerplate-only HTML yields an empty string. Malformed markup is parsed
    on a best-effort basis, pages are never truncated, and paths with tied scores are all kept. Every input row is
    preserved, including duplicates, along with its other columns.
    """

    def extract_batch(html_pages: pa.Array) -> list[list[str]]:
        return [[extract_page_text(html, threshold) for html in html_pages.to_pylist()]]

    return with_batch_columns(
        pages, sanitized_text("html"), "text string", lambda: extract_batch
    )


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return a page's headline and the blocks whose path scores at least ``threshold`` times the highest score."""
    page = Page(html)
    headline = _find_headline(page)
    boilerplate = _find_boilerplate(page, headline)
    blocks = [
        block
        for block in page.blocks
        if block is headline or block.element not in boilerplate
    ]
    if not blocks:
        return ""
    article = _find_article(page.elements, blocks, headline)
    paths = _TagPaths(page.elements, article)
    scores = paths.scores(blocks)
    selected = (scores > 0) & (scores >= threshold * scores.max())
    if not (headline and article in headline.element.lineage()):
        headline = None
    return " ".join(
        block.text
        for block in blocks
        if block is headline or selected[paths.number[block.element]]
    )


def _find_headline(page: Page) -> Block | None:
    """Find the most likely headline, preferring an h1 that is in an article, matches the title and is not boilerplate."""
    in_article, in_boilerplate = set(), set()
    for element in page.elements:
        if element.tag in ("article", "main") or element.parent in in_article:
            in_article.add(element)
        if _is_marked_as_boilerplate(element) or element.parent in in_boilerplate:
            in_boilerplate.add(element)

    def score_heading(block: Block) -> int:
        element = block.element
        is_title = bool(page.title) and (
            block.text in page.title or page.title in block.text
        )
        return (
            (element in in_article)
            + 2 * is_title
            + (element.tag == "h1")
            + (element not in in_boilerplate)
        )

    candidates = (block for block in page.blocks if block.element.tag in ("h1", "h2"))
    best = max(
        candidates,
        key=lambda block: (score_heading(block), block.prose_chars),
        default=None,
    )
    return (
        best
        if best and score_heading(best) >= (2 if best.element.tag == "h1" else 3)
        else None
    )


def _is_marked_as_boilerplate(element: Element) -> bool:
    return element.tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(
        element.name_words
    )


def _find_boilerplate(page: Page, headline: Block | None) -> set[Element]:
    """Return elements marked as boilerplate and their descendants, exempting wrappers of the main content."""
    prose_chars = _subtree_sums(
        page.elements, page.blocks, lambda block: block.prose_chars
    )
    headline_lineage = headline.element.lineage() if headline else ()
    wrappers = {
        element
        for element in headline_lineage
        if 2 * prose_chars[element] > prose_chars[page.elements[0]]
    }
    for element in reversed(page.elements):
        if element.tag == "main" or element in wrappers:
            wrappers |= {element, element.parent}
    boilerplate = set()
    for element in page.elements:
        if element.parent in boilerplate or (
            _is_marked_as_boilerplate(element) and element not in wrappers
        ):
            boilerplate.add(element)
    return boilerplate


def _find_article(
    elements: list[Element], blocks: list[Block], headline: Block | None
) -> Element | None:
    """Return the element containing the article, or None if neither the headline nor the markup identifies it."""
    prose_chars = _subtree_sums(elements, blocks, lambda block: block.prose_chars)
    n_paragraphs = _subtree_sums(
        elements, blocks, lambda block: block.prose_chars >= _PARAGRAPH_CHARS
    )

    def has_body_text(element: Element) -> bool:
        return (
            n_paragraphs[element] >= 2
            or 8 * prose_chars[element] > prose_chars[elements[0]]
        )

    headline_ancestors = list(headline.element.lineage())[1:] if headline else []
    by_size = sorted(filter(has_body_text, elements), key=prose_chars.get, reverse=True)
    candidates = [
        *(
            element
            for element in headline_ancestors
            if element.tag == "article" and prose_chars[element]
        ),
        *(element for element in by_size if element.tag == "article"),
        # <body> is a candidate only if it is the headline's direct parent.
        *filter(has_body_text, headline_ancestors[:-1] or headline_ancestors),
        *(element for element in by_size if element.tag == "main"),
    ]
    return candidates[0] if candidates else None


def _subtree_sums(
    elements: list[Element], blocks: list[Block], metric: Callable[[Block], int]
) -> Counter:
    """Sum ``metric`` over the blocks in each element's subtree, excluding headings."""
    sums = Counter()
    for block in blocks:
        sums[block.element] += 0 if block.element.tag in HEADINGS else metric(block)
    for element in reversed(elements[1:]):
        sums[element.parent] += sums[element]
    return sums


class _PathStep(NamedTuple):
    """The last segment of a tag path."""

    parent: int
    tag: str
    name_words: frozenset[str]
    in_article: bool


class _TagPaths:
    """The distinct tag paths of a page, numbered with parents first."""

    def __init__(self, elements: list[Element], article: Element | None):
        self.number = {elements[0]: 0}
        self._steps = [_PathStep(0, "body", frozenset(), elements[0] is article)]
        self._is_declared = article is not None and article.tag == "article"
        path_ids = {}
        for element in elements[1:]:
            parent = self.number[element.parent]
            step = _PathStep(
                parent,
                element.tag,
                element.name_words,
                element is article or self._steps[parent].in_article,
            )
            if step not in path_ids:
                path_ids[step] = len(self._steps)
                self._steps.append(step)
            self.number[element] = path_ids[step]

    def scores(self, blocks: list[Block]) -> np.ndarray:
        """Score each path as the geometric mean of its four smoothed ratios, times its fraction of non-link text.

        The ratios are text length and punctuation count, per block and per container. The paragraphs of an article
        share a container, while each comment or teaser has its own.
        """
        paths = [self.number[block.element] for block in blocks]
        containers = defaultdict(set)
        for path, block in zip(paths, blocks, strict=True):
            containers[path].add(block.element.parent)
        features = [
            (
                1,
                len(block.text),
                block.prose_chars,
                len(_PUNCTUATION.findall(block.text)),
            )
            for block in blocks
        ]
        totals = np.zeros((len(self._steps), 4))
        np.add.at(totals, paths, features)
        n_blocks, total_chars, prose_chars, punctuation_chars = totals.T
        prose_fraction = prose_chars / np.maximum(total_chars, 1)
        divisors = np.maximum(
            [n_blocks, [len(containers[path]) for path in range(len(totals))]], 1
        )
        ratios = np.vstack(
            (
                prose_chars / divisors,
                (punctuation_chars + 1) * prose_fraction / divisors,
            )
        ).T
        ratios *= np.array(
            [[1 if step.in_article else _OUTSIDE_WEIGHT] for step in self._steps]
        )
        return self._smooth(ratios).prod(axis=1) ** 0.25 * prose_fraction

    def _smooth(self, ratios: np.ndarray) -> np.ndarray:
        """Propagate the maximum ratios up and down the tree, decaying them at each container boundary.

        No decay applies within text structure or inside an explicit ``<article>`` element. This retains headings,
        lists, tables and short lines that appear between paragraphs.
        """

        def get_weight(step: _PathStep, exempt_tags: frozenset[str]) -> float:
            is_exempt = step.tag in exempt_tags or (
                self._is_declared and self._steps[step.parent].in_article
            )
            return 1 if is_exempt else _CONTAINER_WEIGHT

        smoothed = ratios.copy()
        indexed_steps = list(enumerate(self._steps))
        top_down_exempt = _TEXT_TAGS | _INSET_TAGS
        for path, step in reversed(indexed_steps):
            np.maximum(
                smoothed[step.parent],
                get_weight(step, _TEXT_TAGS) * smoothed[path],
                out=smoothed[step.parent],
            )
        for path, step in indexed_steps:
            np.maximum(
                smoothed[path],
                get_weight(step, top_down_exempt) * smoothed[step.parent],
                out=smoothed[path],
            )
        return smoothed

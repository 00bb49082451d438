"""Parse HTML into text blocks and a tree of block-level elements, tolerating malformed markup."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start and end a block of text.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Void elements, and elements whose content is excluded from the extracted text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Unclosed constructs match to the end of the page, as in a browser. This avoids backtracking and keeps parsing linear.
_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>=]++|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw_tag>script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES}>?(?P<raw>.*?)(?:</(?P=raw_tag)[^>]*+>?|\Z)
      | (?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe an element's context or topic, like "has-sidebar" and "tag-cookies".
_DESCRIPTIVE_NAME = re.compile(r"\b(category|has|no|tag|with|without)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate numeric references to stay within Python's int parsing limit. Eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block-level element with the lowercased words from its class, id and role attributes."""

    tag: str
    parent: "Element | None" = field(default=None, repr=False)
    name_words: frozenset[str] = frozenset()

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    element: Element
    text: str
    link_chars: int

    @property
    def prose_chars(self) -> int:
        return max(len(self.text) - self.link_chars, 0)


class _OpenElement(NamedTuple):
    tag: str
    block_element: Element
    depth_of_block: int
    unread: bool


class Page:
    """A parsed HTML page with its block-level elements (parents first), text blocks and title."""

    def __init__(self, html: str):
        self.elements = [Element("body")]
        self.blocks: list[Block] = []
        self.title = ""
        self._stack = [_OpenElement("body", self.elements[0], 0, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0
        offset = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[offset : markup.start()])
            offset = markup.end()
            if markup["end"]:
                self._end_tag(markup["tag"].lower())
            elif markup["tag"]:
                self._start_tag(markup["tag"].lower(), markup["attributes"])
            elif not self.title and (markup["raw_tag"] or "").lower() == "title":
                self.title = " ".join(_decode_entities(markup["raw"]).split())
        self._add_text(html[offset:])
        self._end_block()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._add_text(" ")
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag in _SKIPPED_TAGS and attributes.endswith("/"))
        ):
            return
        if tag in _BLOCK_TAGS and not (
            self._stack[-1].unread and self._stack[-1].tag not in ("p", tag)
        ):
            self._end_block()
            while (
                open_tag := self._stack[-1].block_element.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_down_to(self._stack[-1].depth_of_block)
        _, element, depth, skipped = self._stack[-1]
        attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
        skipped = (
            skipped
            or tag in _SKIPPED_TAGS
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        )
        if tag in _BLOCK_TAGS:
            element = Element(tag, element, _extract_name_words(attrs))
            depth = len(self._stack)
            self.elements.append(element)
        self._depths[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, element, depth, skipped))

    def _end_tag(self, tag: str) -> None:
        if depths := self._depths[tag]:
            # A misnested inline end tag does not close blocks opened after its start tag.
            if (
                tag in _BLOCK_TAGS
                or tag in _SKIPPED_TAGS
                or tag == "a"
                or depths[-1] > self._stack[-1].depth_of_block
            ):
                self._close_down_to(depths[-1])

    def _add_text(self, text: str) -> None:
        if text and not self._stack[-1].unread:
            self._pieces.append(_decode_entities(text))
            self._link_chars += len(self._pieces[-1]) if self._depths["a"] else 0

    def _close_down_to(self, depth: int) -> None:
        if depth <= self._stack[-1].depth_of_block:
            self._end_block()
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._stack[-1].block_element, text, self._link_chars)
            )
        self._pieces, self._link_chars = [], 0


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _extract_name_words(attributes: dict[str, str]) -> frozenset[str]:
    names = " ".join(
        value for name, value in attributes.items() if name in ("class", "id", "role")
    )
    return frozenset(
        map(str.lower, _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names)))
    )

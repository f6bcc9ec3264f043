"""Parse possibly malformed HTML into blocks of visible text with metadata derived from the markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)([^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*)>?"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_LONG_NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{8})[0-9]*")
_NAME_PART = re.compile(
    r"\b(?:has|with|without|no|tag|category)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)"
)

# HTML tags by their role in text extraction: skipped (never shown), void (no end tag), boilerplate and block-level.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noscript script select style svg template textarea title".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
_BLOCK_TAGS = _BOILERPLATE_TAGS | frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hr li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Keywords in class, id, role and itemprop attributes that indicate boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice notices pagination popup promo related replies reply share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())


class Region(IntEnum):
    """Page region type inferred from markup, ordered from least to most likely to be main content."""

    FURNITURE = 0
    UNMARKED = 1
    CONTENT = 2
    ARTICLE = 3


class Element(NamedTuple):
    """An open element. ``holder`` and ``furniture`` are the IDs of the nearest block-level and boilerplate elements."""

    tag: str
    block_tag: str
    holder: int
    depth: int
    region: Region
    furniture: int | None
    linked: bool


class Block(NamedTuple):
    """Text between block boundaries, with its link density and DOM tree distance from the previous block."""

    text: str
    link_share: float
    distance: int
    element: Element


class Page(NamedTuple):
    """A parsed page: its non-empty blocks and the parent ID of each block-level element, both in document order."""

    blocks: list[Block]
    parents: dict[int, int]


@lru_cache(maxsize=4096)
def _classify_tag(tag: str, attributes: str, within: Region) -> Region:
    """Classify an element's region from its start tag. A header is boilerplate unless it is inside an article."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    hint_attrs = () if tag in ("html", "body") else ("class", "id", "role", "itemprop")
    hint_text = " ".join(attrs.get(name, "") for name in hint_attrs)
    words = {tag, *(word.lower() for word in _NAME_PART.findall(hint_text))}
    hidden = "hidden" in attrs or _INVISIBLE_STYLE.search(attrs.get("style", ""))
    if (
        hidden
        or tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_WORDS
        or ("header" in words and within != Region.ARTICLE)
    ):
        return Region.FURNITURE
    if tag == "article":
        return Region.ARTICLE
    return Region.CONTENT if words & _CONTENT_WORDS else Region.UNMARKED


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each markup token."""
    position = 0
    while match := _MARKUP.search(html, position):
        text = html[position : match.start()]
        position = match.end()
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _SKIPPED_TAG_END_PATTERNS:
            if not closing and not attributes.endswith("/"):
                position = _SKIPPED_TAG_END_PATTERNS[tag].search(html, position).end()
            tag = ""
        yield text, bool(closing), tag, attributes
    yield html[position:], True, "body", ""


class _PageParser:
    """Parser that tracks the stack of open elements and buffers text until the next block boundary."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.parents: dict[int, int] = {}
        self._stack = [Element("", "", 0, 0, Region.UNMARKED, None, False)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._owner = self._stack[0]
        self._linked_length = self._elements = self._shallowest = 0

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not text.isspace():
            if element.furniture != self._owner.furniture:
                self._end_block()
            self._owner = element
            self._linked_length += len(text.strip()) * element.linked
        self._pieces.append(text)

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end("p")
        if tag == "a" or (
            tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].block_tag == tag
        ):
            self.end(tag)
        if tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS:
            return
        parent, self._elements = self._stack[-1], self._elements + 1
        region = _classify_tag(tag, attributes, parent.region)
        block = (
            (tag, self._elements, parent.depth + 1)
            if is_block
            else (parent.block_tag, parent.holder, parent.depth)
        )
        boilerplate_id = (
            self._elements if region == Region.FURNITURE else parent.furniture
        )
        self._stack.append(
            Element(
                tag,
                *block,
                max(region, parent.region),
                boilerplate_id,
                parent.linked or tag == "a",
            )
        )
        self._open[tag] += 1
        if is_block:
            self.parents[self._elements] = parent.holder

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            self._open[self._stack.pop().tag] -= 1
        self._shallowest = min(self._shallowest, self._stack[-1].depth)

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            previous_depth = self.blocks[-1].element.depth if self.blocks else 0
            distance = abs(previous_depth - self._shallowest) + abs(
                self._owner.depth - self._shallowest
            )
            self.blocks.append(
                Block(
                    text,
                    min(1.0, self._linked_length / len(text)),
                    distance,
                    self._owner,
                )
            )
            self._shallowest = self._owner.depth
        self._pieces, self._linked_length = [], 0


def parse_page(html: str) -> Page:
    """Parse a page into text blocks, decoding character references and collapsing whitespace."""
    parser = _PageParser()
    for text, closing, tag, attributes in _tokenize_html(html):
        if text:
            parser.add_text(
                unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
                if "&" in text
                else text
            )
        if tag and closing:
            parser.end(tag)
        elif tag:
            parser.start(tag, attributes)
    return Page(parser.blocks, parser.parents)

"""A lenient parser that converts real-world HTML into a flattened element tree."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser


def _tag_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories, based on the HTML standard.
VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
PARAGRAPH_TAGS = HEADING_TAGS | _tag_set(
    "p pre address caption figcaption legend summary dt"
)
CONTAINER_TAGS = _tag_set(
    """body main article section div center blockquote figure details header footer nav aside
    form fieldset dialog menu hgroup ul ol li dl dd table thead tbody tfoot tr td th"""
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS | {"br", "hr"}
NON_TEXT_TAGS = _tag_set(
    """title script style noscript template iframe object svg canvas audio video select datalist
    textarea button"""
)
# Start tag -> (open tags it implicitly closes, scope boundaries that prevent this if opened since).
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Page:
    """Elements in document order, so each follows its parent; the body is element 0.

    ``texts`` holds (element, block, text) tuples. Text nodes in one block share a block number.
    """

    tags: list[str]
    parents: list[int]
    attributes: list[dict[str, str | None]]
    texts: list[tuple[int, int, str]]


def parse_page(html: str) -> Page:
    """Parse a page, skipping content that a browser would not render as text."""
    parser = _PageParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    return parser.page


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page(["body"], [0], [{}], [])
        self._block = 0
        # Stack of open tags with their elements (None if skipped), and stack depths by tag name.
        self._open: list[tuple[str, int | None]] = [("body", 0)]
        self._depths: defaultdict[str, list[int]] = defaultdict(lambda: [0])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._block += 1
            if tag != "br":
                self._close(("p",))
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if tag in VOID_TAGS:
            return
        parent = self._open[-1][1]
        element = None
        attributes = dict(attrs)
        if (
            parent is not None
            and tag not in NON_TEXT_TAGS
            and not _is_hidden(attributes)
        ):
            element = len(self.page.tags)
            self.page.tags.append(tag)
            self.page.parents.append(parent)
            self.page.attributes.append(attributes)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element))

    def handle_endtag(self, tag: str) -> None:
        self._block += tag in BLOCK_TAGS
        self._close(tuple(HEADING_TAGS) if tag in HEADING_TAGS else (tag,))

    def handle_data(self, data: str) -> None:
        if (element := self._open[-1][1]) is not None:
            self.page.texts.append((element, self._block, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def _close(self, tags: tuple[str, ...], scope_tags: tuple[str, ...] = ()) -> None:
        """Close the innermost open element matching ``tags``, if in scope, and its descendants."""
        depth = max([self._depths[tag][-1] for tag in tags])
        if depth and all(self._depths[tag][-1] < depth for tag in scope_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop()[0]].pop()


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE_PATTERN.search(style))

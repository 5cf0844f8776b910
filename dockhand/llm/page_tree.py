"""Parse possibly malformed HTML into a tree of block-level elements over text blocks.

Parsing is a single pass over the tags, so it runs in linear time at any nesting depth.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import accumulate

# HTML element categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Browsers insert these tags when a page omits them, so they carry no information.
_IMPLIED_TAGS = {"html", "head", "body"}
# Tags that a start tag closes if they are the innermost open block. Every block tag closes a <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""
      <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+
      (?:(?<=/)>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    | <[!?/][^>]*+>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the page's text blocks in the range [`first`, `end`)."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    first: int
    end: int = 0


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, with entities decoded and whitespace collapsed."""

    owner: Element
    text: str
    linked_chars: int


class BlockPrefixSums:
    """Prefix sums of per-block values, giving the total for any element in constant time."""

    def __init__(self, values: Iterable[float]):
        self._before = list(accumulate(values, initial=0))

    def __call__(self, element: Element) -> float:
        return self._before[element.end] - self._before[element.first]


class PageTree:
    """A page's block-level `elements` (parents first) and text `blocks`, in document order.

    Text is omitted from inline elements for which `is_muted` returns True.
    """

    def __init__(self, page: str, is_muted: Callable[[Element], bool]):
        self.elements = [Element("body", {}, None, 0)]
        self.blocks: list[Block] = []
        self._is_muted, self._muted_by = is_muted, None
        self._owner, self._open, self._open_tags = (
            self.elements[0],
            self.elements[:1],
            Counter(),
        )
        self._parts = []
        self._linked_chars = 0
        self._line_is_empty = False

        position = 0
        for match in _MARKUP.finditer(page):
            self._add_text(page[position : match.start()])
            position = match.end()
            tag = (match["tag"] or "html").lower()
            if tag in _IMPLIED_TAGS:
                continue
            if match["end"]:
                self._end(tag)
            else:
                self._start(tag, match["attributes"])
        self._add_text(page[position:])
        while self._open:
            self._close_innermost()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self._break_line()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while self._owner.tag in ("p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ())):
                self._end(self._owner.tag)
        if tag in _VOID_TAGS or re.search(r"""(^|["'\s])/$""", raw_attributes[-2:]):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        if tag == "a" and "href" not in attributes:
            return
        element = Element(tag, attributes, self._owner, len(self.blocks))
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self.elements.append(element)
            self._owner = element
        elif not self._muted_by and self._is_muted(element):
            self._muted_by = element

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def _close_innermost(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._muted_by:
            self._muted_by = None
        if element is self._owner:
            self._end_block()
            element.end, self._owner = len(self.blocks), element.parent
        return element.tag

    def _add_text(self, raw: str) -> None:
        if not raw or self._muted_by:
            return
        text = (
            html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", raw)) if "&" in raw else raw
        )
        self._parts.append(text)
        self._line_is_empty &= text.isspace()
        if self._open_tags["a"]:
            self._linked_chars += len(" ".join(text.split()))

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and an empty line as a block boundary."""
        if self._line_is_empty:
            self._end_block()
        self._parts.append(" ")
        self._line_is_empty = True

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(Block(self._owner, text, self._linked_chars))
        self._parts, self._linked_chars = [], 0

"""Extract the visible text blocks of an HTML page and classify them by their surrounding markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories from the HTML standard.
_BLOCK_TAGS = _parse_name_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _parse_name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_IGNORED_TAGS = _parse_name_set(
    "audio button canvas datalist object select svg template video"
)
_IMPLICITLY_CLOSED_BY = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags, ARIA roles and class name keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = _parse_name_set("aside dialog footer menu nav search")
_BOILERPLATE_ROLES = _parse_name_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
_BOILERPLATE_WORDS = _parse_name_set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination paywall popup promo promotion recommended related replies reply respond share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar trending widget"
)
_CONTENT_WORDS = _parse_name_set("article content entry main post story")

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?|<[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SENTENCE_ENDS = tuple('.!?…。！？"”»')
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{8})\d*")


class Region(IntEnum):
    """Markup-based classification of an element, ordered from least to most likely to be content."""

    HIDDEN = 0
    FURNITURE = 1
    HEADER = 2
    """Boilerplate, except for the headings in an article's own header."""
    SUSPECT = 3
    """A form, or an element with a boilerplate class name. Some pages wrap all their content in one."""
    UNMARKED = 4
    MAIN = 5
    ARTICLE = 6


_CONTENT_TAGS = {"article": Region.ARTICLE, "main": Region.MAIN}


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    parent: Element | None
    depth: int
    region: Region
    is_link: bool = False
    block: Element | None = None
    """The nearest block-level element, which may be this one."""
    prose_chars: int = 0
    """The number of non-link characters in this element's subtree."""
    has_lead: bool = False
    """Whether this element's subtree contains an `h1` or `main` element."""
    in_article: bool = False
    span: range = range(0)
    """The document-order indices of this element and its descendants."""


@dataclass(slots=True)
class Block:
    """A run of text between two block-level tags."""

    text: str
    link_share: float
    element: Element
    distance: int
    """The DOM tree distance from the previous block."""

    @property
    def prose_chars(self) -> float:
        return len(self.text) * (1 - self.link_share)

    @property
    def ends_sentence(self) -> bool:
        return self.text.endswith(_SENTENCE_ENDS)


def parse_text_blocks(page: str) -> list[Block]:
    """Parse a page into text blocks in document order. Tolerates malformed HTML and runs in linear time."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP_PATTERN.search(page, position):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag not in _RAW_TEXT_TAGS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
    parser.add_text(page[position:])
    return parser.finish()


class _BlockParser:
    def __init__(self):
        self._current = Element("html", None, 0, Region.UNMARKED)
        self._current.block = self._current
        self._elements = [self._current]
        self._open_tags: Counter[str] = Counter()
        self._blocks: list[Block] = []
        self._parts: list[str] = []
        self._link_chars = 0
        self._least_depth = 0

    def add_text(self, text: str) -> None:
        if self._current.region != Region.HIDDEN:
            if "&" in text:
                text = html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            self._parts.append(text)
            if self._current.is_link:
                self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self._current.block.tag == "p":
                self.close("p")
        unclosed_tag = "a" if tag == "a" else self._current.block.tag
        if unclosed_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self.close(unclosed_tag)
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or (tag in _IGNORED_TAGS and attributes.endswith("/")):
            return
        parent = self._current
        region = _classify_element(tag, attributes)
        if parent.region == Region.HIDDEN:
            region = Region.HIDDEN
        is_link = parent.is_link or (tag == "a" and "href" in attributes.lower())
        element = Element(tag, parent, parent.depth + 1, region, is_link)
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.has_lead = tag in ("h1", "main")
        self._elements.append(element)
        self._open_tags[tag] += 1
        self._current = element

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while self._open_tags[tag]:
            element = self._current
            if element.block is element:
                self._end_block()
            self._open_tags[element.tag] -= 1
            self._current = element.parent
            self._least_depth = min(self._least_depth, self._current.depth)
            if element.tag == tag:
                return

    def finish(self) -> list[Block]:
        """Aggregate subtree sizes bottom-up, propagate regions top-down, and return the blocks."""
        self._end_block()
        root, *descendants = self._elements
        for index, element in enumerate(self._elements):
            element.span = range(index, index + 1)
        for element in reversed(descendants):
            parent = element.parent
            parent.prose_chars += element.prose_chars
            parent.has_lead |= element.has_lead
            parent.span = range(
                parent.span.start, max(parent.span.stop, element.span.stop)
            )
        for element in descendants:
            is_main_container = (
                element.tag in _CONTENT_TAGS
                or 2 * element.prose_chars > root.prose_chars
            )
            if (
                element.region == Region.SUSPECT
                and element.has_lead
                and is_main_container
            ):
                element.region = _CONTENT_TAGS.get(element.tag, Region.UNMARKED)
            min_region, max_region = sorted((element.region, element.parent.region))
            element.region = min_region if min_region < Region.UNMARKED else max_region
            element.in_article = (
                element.parent.in_article or element.region == Region.ARTICLE
            )
        return self._blocks

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split()) if self._parts else ""
        if text:
            element = self._current.block
            previous_depth = self._blocks[-1].element.depth if self._blocks else 0
            distance = (
                previous_depth
                + element.depth
                - 2 * min(self._least_depth, element.depth)
            )
            link_chars = min(self._link_chars, len(text))
            self._blocks.append(Block(text, link_chars / len(text), element, distance))
            element.prose_chars += len(text) - link_chars
            self._least_depth = element.depth
        self._parts, self._link_chars = [], 0


@lru_cache(maxsize=1024)
def _classify_by_names(names: str) -> Region:
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
    if words & _BOILERPLATE_WORDS:
        return Region.SUSPECT
    if "header" in words:
        return Region.HEADER
    return Region.MAIN if words & _CONTENT_WORDS else Region.UNMARKED


def _classify_element(tag: str, attributes: str) -> Region:
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if (
        tag in _IGNORED_TAGS
        or "hidden" in values
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    ):
        return Region.HIDDEN
    role = values.get("role", "").lower()
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return Region.FURNITURE
    if tag in ("header", "form"):
        return Region.HEADER if tag == "header" else Region.SUSPECT
    if tag in ("html", "body"):
        return Region.UNMARKED
    region = _classify_by_names(
        f"{values.get('class', '')} {values.get('id', '')} {values.get('itemprop', '')}"
    )
    return (
        region
        if region < Region.UNMARKED
        else _CONTENT_TAGS.get(tag) or _CONTENT_TAGS.get(role, region)
    )

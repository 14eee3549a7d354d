"""Segment an HTML page into text blocks and infer region roles from its markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block tags delimit text blocks, void tags have no content, and skipped tags contain no body text.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes (their end tags are optional).
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags, ARIA roles and class/id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer discussion foot footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
_HEADER_NAMES = frozenset("head header".split())
_ARTICLE_NAMES = frozenset("article content entry main post story".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{9,})")


class Role(Enum):
    FURNITURE = "declared to surround the article"
    SUSPECT = "a form, or named like furniture"
    HEADER = "the header of the page or of the article"
    ARTICLE = "declared to be an article"
    MAIN = "declared to be the page's main part"
    CONTENT = "named like an article"
    PLAIN = "a container of which the markup says nothing"


@dataclass
class Block:
    """A text block. `tag` is its innermost block element; `link_density` is the fraction of text inside links."""

    text: str
    tag: str
    link_density: float


@dataclass
class Region:
    """The block range [`start`, `stop`) covered by an element, with the role inferred from its markup."""

    role: Role
    start: int
    stop: int


@dataclass
class _Element:
    tag: str
    role: Role | None = None
    start: int = 0
    block_tag: str = ""
    unread: bool = False
    linked: bool = False


def _infer_role(tag: str, attributes: dict[str, str]) -> Role | None:
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return Role.FURNITURE
    if tag == "main" or attributes.get("role") == "main":
        return Role.MAIN
    if tag in ("html", "body"):
        return None
    # Ignore heading ids: they are generated from the heading text and do not indicate a role.
    class_and_id = f"{attributes.get('class', '')} {'' if tag in HEADINGS else attributes.get('id', '')}"
    tokens = {word.lower() for word in _NAME_WORD.findall(class_and_id)}
    if tag == "form" or tokens & _BOILERPLATE_NAMES:
        return Role.SUSPECT
    if tag == "header" or tokens & _HEADER_NAMES:
        return Role.HEADER
    if tag == "article" or attributes.get("role") == "article":
        return Role.ARTICLE
    if tokens & _ARTICLE_NAMES or attributes.get("itemprop") == "articleBody":
        return Role.CONTENT
    return Role.PLAIN if tag in ("div", "section", "td") else None


class _Segmenter(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.regions: list[Region] = []
        self._open = [_Element("")]
        self._open_counts: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and not (
            self._open[-1].unread and self._open[-1].tag in _SKIPPED_TAGS
        ):
            self._end_block()
            while (
                unclosed_tag := self._open[-1].block_tag
            ) == "p" or unclosed_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(unclosed_tag)
        elif tag == "a":
            self.handle_endtag(tag)
        elif tag == "br":
            self._line_break()
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        role = _infer_role(tag, attributes)
        is_skipped = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        # Inline ads and share buttons cannot be removed from their block, so count them as link text.
        is_link = (tag == "a" and "href" in attributes) or (
            not is_block and role in (Role.FURNITURE, Role.SUSPECT)
        )
        block_context = (
            (role, len(self.blocks), tag) if is_block else (None, 0, parent.block_tag)
        )
        self._open.append(
            _Element(
                tag,
                *block_context,
                parent.unread or is_skipped,
                parent.linked or is_link,
            )
        )
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_counts[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unread:
            self._text.append(data)
            self._after_break &= data.isspace()
            if element.linked:
                self._link_chars += len(" ".join(data.split()))

    def close(self) -> None:
        # Discard truncated markup at the end of the page so it is not emitted as text.
        if self.rawdata.startswith("<"):
            self.rawdata = ""
        super().close()
        self._end_block()
        while len(self._open) > 1:
            self._close_innermost()

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace and two in a row as a block boundary."""
        if self._after_break:
            self._end_block()
        self._text.append(" ")
        self._after_break = True

    def _close_innermost(self) -> str:
        element = self._open[-1]
        if element.tag in _BLOCK_TAGS and not element.unread:
            self._end_block()
        if element.role and element.start < len(self.blocks):
            self.regions.append(Region(element.role, element.start, len(self.blocks)))
        self._open_counts[self._open.pop().tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            self.blocks.append(
                Block(text, self._open[-1].block_tag, self._link_chars / len(text))
            )
        self._text, self._link_chars = [], 0


def segment(html: str) -> tuple[list[Block], list[Region]]:
    """Return the blocks in page order and the regions, innermost first. Tolerates unclosed and unmatched tags."""
    # Python rejects integers with thousands of digits. Nine digits already exceed the Unicode range, so truncate.
    html = _OVERLONG_CHARREF_PATTERN.sub(
        lambda match: f"&#0{match[1].lstrip('0')[:9]}", html.removeprefix("\ufeff")
    )
    segmenter = _Segmenter()
    # Parse marked sections as comments, as browsers do. Python's parser fails on unknown ones.
    segmenter.feed(html.replace("<![", "<! ["))
    segmenter.close()
    return segmenter.blocks, segmenter.regions

"""Parse an HTML page into visible text blocks, each annotated with its position in the page structure."""

import re
from collections import Counter
from collections.abc import Iterator
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Tags grouped by their effect on text extraction: block boundaries, void, raw text and non-text elements.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Open elements that each start tag implicitly closes. Any block tag except <br> also closes an open <p>.
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Boilerplate is identified by these tags, or by these keywords in a class, id or role.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
# Class names such as "has-sidebar" or "tag-social" describe the page or post, so they do not indicate boilerplate.
_MODIFIER_CLASS_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TAGS
}


class Zone(IntEnum):
    """A block's page region, inferred from the enclosing markup.

    ``FURNITURE`` is boilerplate, and ``BURIED`` is an article nested inside boilerplate.
    """

    FURNITURE = 0
    BURIED = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


class Block(NamedTuple):
    """A text block. ``slot`` hashes its path of tags and classes, and ``linked`` is true if it is mostly link text."""

    text: str
    slot: int
    zone: Zone
    linked: bool


class _Element(NamedTuple):
    tag: str
    block_tag: str
    slot: int
    zone: Zone
    unseen: bool
    heads_article: bool


def parse_html_blocks(html: str | None) -> list[Block]:
    """Return the text blocks in document order, with character references decoded and whitespace collapsed.

    Malformed HTML is tolerated: unmatched end tags are ignored, and unclosed elements end with their parent or the page.
    """
    parser = _BlockParser()
    for kind, value, attributes in _tokenize_html(html or ""):
        if kind == "text":
            parser.add_text(value)
        elif kind == "start":
            parser.start(value, attributes)
        else:
            parser.end(value)
    parser.end_block()
    return parser.blocks


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    pos = 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            yield "text", html[pos : markup.start()], ""
        slash, tag, attributes = markup.groups("")
        tag, pos = tag.lower(), markup.end()
        if slash:
            yield "end", tag, ""
        elif tag in _RAW_TAGS:
            pos = (
                pos
                if attributes.endswith("/")
                else _RAW_END_TAG_PATTERNS[tag].search(html, pos).end()
            )
        elif tag:
            yield "start", tag, attributes
    yield "text", html[pos:], ""


class _BlockParser:
    """Build blocks from HTML tokens, tracking the stack of open elements and the current block's text."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [
            _Element("", "", 0, Zone.UNMARKED, unseen=False, heads_article=False)
        ]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_characters = 0

    def add_text(self, text: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)))
            self._link_characters += (
                len(self._parts[-1].strip()) if self._open_tags["a"] else 0
            )

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (open_tag := self._open[-1].block_tag) in _CLOSED_BY.get(tag, ()) or (
                open_tag == "p" and tag != "br"
            ):
                self.end(open_tag)
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith(("'/", '"/', " /"))
            and attributes != "/"
        ):
            self._open.append(_make_child_element(self._open[-1], tag, attributes))
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        while True:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            self.blocks.append(
                Block(
                    text,
                    element.slot,
                    element.zone,
                    2 * self._link_characters > len(text),
                )
            )
        self._parts, self._link_characters = [], 0


@lru_cache(maxsize=1024)
def _make_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    hidden = (
        "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
    )
    skip_text = parent.unseen or hidden or tag in _NON_TEXT_TAGS
    if tag not in _BLOCK_TAGS:
        return parent._replace(tag=tag, unseen=skip_text)

    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    filtered_names = " ".join(
        name for name in names if not name.startswith(_MODIFIER_CLASS_PREFIXES)
    )
    keywords = {
        word.lower()
        for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", filtered_names)
    }
    if tag in ("html", "body"):
        zone, keywords = parent.zone, set()
    elif tag == "main" or attrs.get("role") == "main":
        zone = max(parent.zone, Zone.MAIN)
    elif (
        tag in _BOILERPLATE_TAGS
        or keywords & _BOILERPLATE_KEYWORDS
        or ("header" in keywords and parent.zone < Zone.MAIN)
    ):
        zone = Zone.FURNITURE
    elif tag == "article" or attrs.get("itemprop") == "articleBody":
        zone = Zone.ARTICLE if parent.zone >= Zone.UNMARKED else Zone.BURIED
    elif (tag in _HEADINGS and parent.heads_article) or (
        tag == "h1" and parent.zone == Zone.MAIN
    ):
        zone = Zone.ARTICLE
    else:
        zone = parent.zone
    slot = crc32(" ".join([tag, *sorted(keywords)]).encode(), parent.slot)
    in_article_header = parent.heads_article or (
        tag == "header" and parent.zone == Zone.ARTICLE
    )
    return _Element(tag, tag, slot, zone, skip_text, in_article_header)

"""Parse a web page into a sequence of visible text blocks, each with its path of ancestor elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Elements that start a new block of text.
BLOCK_TAGS = """address article aside blockquote body button caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary
table tbody td tfoot th thead tr ul""".split()
# Void elements have no content. Raw text elements have content that is neither parsed as markup nor shown as text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_INVISIBLE_TAGS = frozenset(
    "template svg select datalist object canvas audio video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role attribute that hint at an element's purpose, by category.
HINT_WORDS = {
    "story": "article content main post entry story text body prose blog".split(),
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toc toolbar skip".split(),
    "edge": "header masthead topbar hdr footer foot ftr contentinfo copyright legal colophon".split(),
    "side": "sidebar side aside rail widget complementary related recommended popular trending teaser".split(),
    "notice": "cookie cookies consent gdpr notice banner alert modal popup overlay dialog disclaimer paywall".split(),
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promoted".split(),
    "action": "newsletter subscribe signup login search share sharing social tags byline meta cta".split(),
    "talk": "comment comments reply replies respond response responses discussion disqus feedback".split(),
}
PATH_NAMES = (
    *BLOCK_TAGS,
    "a",
    "label",
    "small",
    "time",
    *(f".{hint}" for hint in HINT_WORDS),
)
PATH_BIT = {name: 1 << index for index, name in enumerate(PATH_NAMES)}
_HINT_BIT = {
    word: PATH_BIT[f".{hint}"] for hint, words in HINT_WORDS.items() for word in words
}
_BOILERPLATE_TAGS = (
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
)
_BOILERPLATE_MASK = (
    sum(map(PATH_BIT.get, _BOILERPLATE_TAGS))
    + sum(set(_HINT_BIT.values()))
    - PATH_BIT[".story"]
)
_BLOCK_TAG_SET = frozenset(BLOCK_TAGS)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_RAW_TAGS})(?![^\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the blocks from index `first` (inclusive) to `end` (exclusive).

    `own` is the element's `PATH_BIT` mask, and `path` also includes its ancestors' bits. `furniture` is the nearest
    element on that path whose markup suggests boilerplate, and `box` is the nearest block-level element.
    """

    tag: str
    parent: "Element | None" = None
    own: int = 0
    path: int = 0
    depth: int = 0
    unseen: bool = False
    first: int = 0
    end: int = 0
    furniture: "Element | None" = None
    box: "Element | None" = None


class Block(NamedTuple):
    """Text between two block boundaries. `shared_depth` is the minimum nesting depth since the previous block."""

    text: str
    element: Element
    linked_chars: int
    shared_depth: int


def page_blocks(html: str) -> list[Block]:
    """Return the text blocks in document order, with character references decoded and whitespace collapsed.

    Malformed markup never raises an error. A single `<br>` counts as whitespace, and two in a row end a block.
    """
    parser = _PageParser()
    parts = _MARKUP_RE.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _PageParser:
    def __init__(self):
        self._blocks, self._open = [], Counter()
        self._current = Element("")
        self._current.box = self._current
        self._runs = []
        self._holder = None
        self._linked = 0
        self._after_break = False
        self._shared_depth = 0

    def add_text(self, text: str) -> None:
        element = self._current
        if element.unseen:
            return
        self._runs.append(unescape(text))
        if text and not text.isspace():
            self._holder = element if self._holder in (None, element) else element.box
            self._linked += len(text) if element.path & PATH_BIT["a"] else 0
            self._after_break = False

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAG_SET:
            self._end_block()
            while (
                container := self._current.box
            ).tag == "p" or container.tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close(container.tag)
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._runs.append(" ")
            self._after_break = True
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAG_SET
            and tag != "a"
            and attributes.endswith("/")
        ):
            return

        parent, (hint_bits, is_hidden) = self._current, (
            _parse_attributes(attributes) if attributes else (0, False)
        )
        own_bits = PATH_BIT.get(tag, 0) | (0 if tag in ("html", "body") else hint_bits)
        is_invisible = (
            parent.unseen or tag in _INVISIBLE_TAGS or is_hidden and tag != "body"
        )
        depth = parent.depth + (tag in _BLOCK_TAG_SET)
        element = Element(
            tag,
            parent,
            own_bits,
            parent.path | own_bits,
            depth,
            is_invisible,
            len(self._blocks),
        )
        element.furniture = (
            element if own_bits & _BOILERPLATE_MASK else parent.furniture
        )
        element.box = element if tag in _BLOCK_TAG_SET else parent.box
        self._current = element
        self._open[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAG_SET:
            self._end_block()
        if self._open[tag]:
            self._close(tag)

    def finish(self) -> list[Block]:
        self._end_block()
        self._close("")
        return self._blocks

    def _close(self, tag: str) -> None:
        while True:
            closed, self._current = self._current, self._current.parent
            closed.end = len(self._blocks) + (self._holder is not None)
            self._open[closed.tag] -= 1
            if closed.box is closed:
                self._shared_depth = min(self._shared_depth, closed.depth - 1)
            if closed.tag == tag:
                return

    def _end_block(self) -> None:
        if self._holder and (text := " ".join("".join(self._runs).split())):
            self._blocks.append(
                Block(
                    text, self._holder, min(self._linked, len(text)), self._shared_depth
                )
            )
            self._shared_depth = self._holder.depth
        self._runs, self._holder, self._linked, self._after_break = [], None, 0, False


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the hint bitmask for an element's class, id and role, and whether the element is hidden."""
    hint_bits, is_hidden = 0, False
    for name, value in _ATTRIBUTE_RE.findall(attributes):
        if (name := name.lower()) in ("class", "id", "role"):
            for word in _NAME_WORD_RE.findall(value):
                hint_bits |= _HINT_BIT.get(word.lower(), 0)
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE_RE.search(value):
            is_hidden = True
    return hint_bits, is_hidden

"""Parse possibly malformed HTML into text blocks and an element tree.

An element's ``role`` is a hash of the host and its DOM path, so it is stable across pages that share a template.
A container's ``seat`` is a hash of its role and its ordinal among the page's containers with that role.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import xxhash

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"(?<=&#)[0-9]{9,}")
_LINE_SEPARATOR = "\N{LINE SEPARATOR}"

# HTML tag categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]", re.IGNORECASE | re.ASCII)
    for name in "iframe noscript script style textarea title".split()
}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CONTAINER_TAGS = set("article aside center div footer form header main nav td".split())
_BLOCK_TAGS = (
    HEADING_TAGS
    | _CONTAINER_TAGS
    | set(
        "address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup hr li menu ol p pre section"
        " summary table tbody tfoot th thead tr ul".split()
    )
)
# Maps elements whose end tag may be missing to the start tags that implicitly close them.
_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th", "tr"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

# Tags, and keywords in classes, ids and ARIA roles, that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer header label menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies copyright dialog discussion foot footer header masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo related replies reply search share sharing side"
    " sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``furniture`` is true if it or an ancestor is marked as boilerplate.

    ``in_header`` is true if its only boilerplate signal is being a header or inside one.
    """

    name: str
    role: int
    parent: "Element | None"
    place: int
    seat: int = 0
    furniture: bool = False
    suspect: bool = False
    is_bare: bool = False
    in_link: bool = False
    in_code: bool = False
    in_main: bool = False
    in_header: bool = False
    characters: int = 0
    holds_title: bool = False
    holds_article: bool = False
    is_titled: bool = False
    # The enclosing block-level, container and article elements. Each may be this element itself.
    block: "Element | None" = None
    container: "Element | None" = None
    article: "Element | None" = None


class Block(NamedTuple):
    """The text between two block boundaries. ``token`` is a hash of the text and its element's role."""

    element: Element
    text: str
    token: int
    place: int
    unlinked: int


class Page(NamedTuple):
    """A page's block-level elements (root first) and text blocks, both in document order."""

    elements: list[Element]
    blocks: list[Block]


class _AttributeHints(NamedTuple):
    """Hints derived from an element's attributes. ``label`` is its first class or id with serial numbers removed."""

    label: str
    is_hidden: bool
    is_main: bool
    furniture_words: set[str]


def _token(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed=seed) >> 1


def _unescape_html(markup: str) -> str:
    """Decode character references. Long decimal ones are truncated to eight digits, enough to remain out of range."""
    if "&#" in markup:
        markup = _OVERLONG_CHAR_REF.sub(
            lambda match: match[0].lstrip("0")[:8] or "0", markup
        )
    return html.unescape(markup)


@lru_cache(maxsize=1 << 12)
def _parse_attributes(markup: str) -> _AttributeHints:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(markup)
    }
    names = (
        _CAMEL_CASE_BOUNDARY.sub(
            "-", " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
        )
        .lower()
        .split()
    )
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    # Skip classes such as "has-sidebar" and "tag-social", which describe the contents rather than the element itself.
    own_names = " ".join(
        name for name in names if not re.match("(has|with|no|tag|category)[-_]", name)
    )
    serial_pattern = r"[-_]\d{3,}" if "class" in attrs else r"[-_]\d+"
    label = re.sub(serial_pattern, "", names[0]) if names else ""
    return _AttributeHints(
        label,
        is_hidden,
        attrs.get("role") == "main",
        _BOILERPLATE_KEYWORDS.intersection(re.findall("[a-z]+", own_names)),
    )


class _PageParser:
    def __init__(self, host: str):
        root = Element("", _token(host, 0), None, 0)
        root.block = root.container = root
        self.elements, self.blocks = [root], []
        self._open = [root]
        self._open_names = Counter()
        self._siblings = Counter()
        self._seats = Counter()
        self._parts, self._linked = [], 0

    def text(self, markup: str) -> None:
        current = self._open[-1]
        if current is current.block or not current.furniture:
            self._parts.append(_unescape_html(markup))
            self._linked += current.in_link * len(self._parts[-1].strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1].block
            position = len(self.elements) + len(self.blocks)
            element.characters += len(text)
            non_link_chars = max(len(text) - self._linked, 0)
            self.blocks.append(
                Block(
                    element, text, _token(text, element.role), position, non_link_chars
                )
            )
        self._parts, self._linked = [], 0

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as a space and two in a row as a block boundary."""
        last_part = next(
            (
                part
                for part in reversed(self._parts)
                if part == _LINE_SEPARATOR or part.strip()
            ),
            None,
        )
        if last_part == _LINE_SEPARATOR:
            self.end_block()
        self._parts.append(_LINE_SEPARATOR)

    def start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
            while name in _CLOSED_BY.get(self._open[-1].block.name, ()):
                self.end(self._open[-1].block.name)
        elif name == "br":
            self._line_break()
        is_empty = name in _VOID_TAGS or (
            name in _BOILERPLATE_TAGS
            and name not in _BLOCK_TAGS
            and attributes.endswith("/")
        )
        if is_empty or name in ("html", "head", "body"):
            return

        parent = self._open[-1]
        label, is_hidden, is_main, boilerplate_keywords = _parse_attributes(attributes)
        # Inside code, a class such as "comment" is only syntax highlighting.
        maybe_boilerplate = bool(boilerplate_keywords) and not parent.in_code
        element = Element(name, 0, parent.block, len(self.elements) + len(self.blocks))
        element.furniture = (
            is_hidden
            or name in _BOILERPLATE_TAGS
            or (parent is not parent.block and parent.furniture)
        )
        element.in_link = parent.in_link or (
            name == "a" and "href" in attributes.lower()
        )
        element.in_code = parent.in_code or name in ("code", "pre")
        element.in_main = parent.in_main or is_main or name == "main"
        element.in_header = not is_hidden and (
            name == "header" or boilerplate_keywords == {"header"}
        )
        if name in _BLOCK_TAGS:
            element.suspect = name == "form" or (
                maybe_boilerplate and name not in HEADING_TAGS
            )
            self._add_block_level(element, label)
        else:
            element.block, element.furniture = (
                parent.block,
                element.furniture or maybe_boilerplate,
            )
        self._open.append(element)
        self._open_names[name] += 1

    def _add_block_level(self, element: Element, label: str) -> None:
        name, parent = element.name, element.parent
        if not label and name in ("div", "td"):
            # Distinguish unlabeled containers by sibling order.
            self._siblings[parent, name] += 1
            label, element.is_bare = f"#{self._siblings[parent, name]}", name == "div"
        element.role, element.block = _token(f"<{name} {label}", parent.role), element
        element.container = element if name in _CONTAINER_TAGS else parent.container
        if name in _CONTAINER_TAGS:
            self._seats[element.role] += 1
            element.seat = _token(f"<#{self._seats[element.role]}", element.role)
        element.article = parent.article or (element if name == "article" else None)
        element.holds_title = name == "h1"
        element.holds_article = name == "main" or (
            name == "h1" and element.article is not None
        )
        self.elements.append(element)

    def end(self, name: str) -> None:
        if not self._open_names[name]:
            return
        if name in _BLOCK_TAGS:
            self.end_block()
        # An inline end tag never closes a block-level element.
        while name in _BLOCK_TAGS or self._open[-1] is not self._open[-1].block:
            closed_name = self._open.pop().name
            self._open_names[closed_name] -= 1
            if closed_name == name:
                break


def _mark_boilerplate(elements: list[Element]) -> None:
    for element in reversed(elements[1:]):
        element.parent.holds_title |= element.holds_title
        element.parent.holds_article |= element.holds_article
        element.parent.characters += 0 if element.furniture else element.characters
    for element in elements[1:]:
        # Ignore boilerplate keywords on an element that wraps the article, or the title and much of the text.
        text_ratio = element.characters / max(elements[0].characters, 1)
        is_wrapper = element.holds_article or (
            element.holds_title and text_ratio > 1 / 3
        )
        is_headline = (
            element.name == "h1" and element.article and not element.article.furniture
        )
        is_unflagged = not (element.furniture or element.suspect)
        element.in_header = (
            element.parent.in_header and is_unflagged
            if element.parent.furniture
            else element.in_header
        )
        element.furniture |= (
            element.parent.furniture or (element.suspect and not is_wrapper)
        ) and not is_headline
        element.container.is_titled |= element.name == "h1" and not element.furniture


def read_page(host: str, markup: str) -> Page:
    """Parse a page into elements and text blocks, decoding character references and collapsing whitespace."""
    parser, offset = _PageParser(host), 0
    while tag := _TAG.search(markup, offset):
        if tag.start() > offset:
            parser.text(markup[offset : tag.start()])
        offset, name = tag.end(), (tag[2] or "").lower()
        if tag[1]:
            parser.end(name)
        elif name in _RAW_TEXT_END_PATTERNS:
            end_tag = _RAW_TEXT_END_PATTERNS[name].search(markup, offset)
            offset = (
                end_tag.start()
                if end_tag
                else offset if tag[3].endswith("/") else len(markup)
            )
        elif name:
            parser.start(name, tag[3])
    parser.text(markup[offset:])
    parser.end_block()
    _mark_boilerplate(parser.elements)
    return Page(parser.elements, parser.blocks)

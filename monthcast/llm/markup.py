"""Strip HTML markup from a page, producing one line per text block.

Pages are often minified, so lines are derived from block elements rather than source line breaks.
Elements that the markup identifies as boilerplate (menus, adverts, etc.) are removed as well.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Container tags define the page layout; the other block tags only split text into blocks.
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav "
    "section td".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _HEADING_TAGS,
    "address blockquote br caption dd dl dt figcaption figure hgroup hr legend li ol p pre summary "
    "table tbody tfoot th thead tr ul".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Attributes that identify an element, and the tags and keywords that indicate boilerplate.
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts publicidad publicite sponsored werbung".split()
)
_COMMENT_WORDS = frozenset(
    "comentario comentarios comment commentaire commentaires commentlist comments disqus kommentar "
    "kommentare replies reply".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    _COMMENT_WORDS,
    "alertdialog banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
    "copyright dialog footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related share sidebar social sponsor subscribe toolbar".split(),
)
_PAGE_HEADERS = frozenset("header site-header top-header".split())
# Classes such as ``has-sidebar`` or ``tag-social`` are modifiers and do not identify the element.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

# Unterminated markup matches to the end of the page, so no input is scanned twice.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (iframe|noembed|noframes|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | [!?/][^>]*>?
    )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+[0-9]*|[A-Z]+|[0-9]\w*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# No valid code point has this many digits, and Python rejects very long integer strings.
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with references to its nearest block, container and article (possibly itself).

    ``outer`` is the enclosing container. Containers share a ``layout`` if they are the same element
    or have the same tag and class under the same parent layout.
    """

    tag: str
    layout: int = 0
    block: Element | None = None
    container: Element | None = None
    outer: Element | None = None
    article: Element | None = None
    in_main: bool = False
    in_link: bool = False
    in_headline: bool = False
    is_furniture: bool = False
    first_line: int = 0
    stop_line: int = 0

    @property
    def has_one_line(self) -> bool:
        return self.stop_line - self.first_line == 1

    def encloses(self, other: Element) -> bool:
        """Return whether this element spans all lines of ``other`` and is not a page-level element."""
        contains_lines = (
            self.first_line <= other.first_line and other.stop_line <= self.stop_line
        )
        return contains_lines and self.tag not in ("page", "html", "body")


class Line(NamedTuple):
    """A block's text, its ``length`` excluding link text, and its enclosing element."""

    text: str
    length: int
    element: Element

    @property
    def box(self) -> Element:
        """The block's article, falling back to the container it shares with other blocks."""
        container = self.element.container
        return self.element.article or (
            container.outer if container.has_one_line else container
        )

    @property
    def part(self) -> Element | int:
        """The grouping key (article or layout) for blocks whose text continues across containers."""
        container = self.element.container
        is_single_block = container.has_one_line and self.element.block is container
        return (
            self.element.article
            or (container.outer if is_single_block else container).layout
        )


def parse_page_lines(html: str) -> list[Line]:
    """Return the page's text blocks in order, with entities decoded and whitespace collapsed."""
    parser, parts = _LineParser(), _MARKUP.split(html)
    parser.take_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.take_text(text)
    return parser.finish()


class _LineParser:
    """Lenient, browser-style parser that tracks open elements and collects their text into lines."""

    def __init__(self) -> None:
        page = Element("page")
        page.block = page.container = page
        self._open = [page]
        self._open_by_tag: dict[str, list[Element]] = defaultdict(list)
        self._lines: list[Line] = []
        self._furniture: list[Element] = []
        self._pieces: list[str] = []
        self._linked_length = self._n_muting = 0

    def take_text(self, text: str) -> None:
        if self._n_muting:
            return
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
        self._pieces.append(text)
        if self._open[-1].in_link and not self._open[-1].in_headline:
            self._linked_length += len(text)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self._pop()
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        parent = self._open[-1]
        parsed_attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        element = Element(
            tag,
            layout=parent.layout,
            block=parent.block,
            container=parent.container,
            outer=parent.container,
            article=parent.article,
            in_main=parent.in_main or "main" in (tag, parsed_attrs.get("role")),
            in_link=parent.in_link or (tag == "a" and "href" in parsed_attrs),
            in_headline=parent.in_headline or tag == "h1",
            is_furniture=_is_boilerplate(tag, parsed_attrs, parent),
            first_line=len(self._lines),
        )
        if tag in _BLOCK_TAGS:
            element.block = element
        if tag in _CONTAINER_TAGS:
            layout_key = parsed_attrs.get(
                "class", tag if tag == "section" else len(self._lines)
            )
            element.container, element.layout = element, hash(
                (parent.layout, tag, layout_key)
            )
        if not parent.article and (
            tag == "article" or parsed_attrs.get("role") == "article"
        ):
            element.article = element
        self._open.append(element)
        self._open_by_tag[tag].append(element)
        self._n_muting += element.is_furniture and tag not in _BLOCK_TAGS

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        candidates = self._open_by_tag[tag]
        # A misnested ``</b>`` must not close containers opened after its start tag.
        if candidates and (tag in _BLOCK_TAGS or self._may_close(candidates[-1])):
            while self._pop().tag != tag:
                pass

    def finish(self) -> list[Line]:
        """Return the non-boilerplate lines. Main content wrappers are kept regardless of name."""
        self._end_line()
        while len(self._open) > 1:
            self._pop()
        cum_length = [0]
        cum_headlines = [0]
        cum_main_lines = [0]
        for line in self._lines:
            cum_length.append(cum_length[-1] + line.length)
            cum_headlines.append(cum_headlines[-1] + line.element.in_headline)
            cum_main_lines.append(cum_main_lines[-1] + line.element.in_main)
        skip_to = list(range(len(self._lines) + 1))
        for element in self._furniture:
            start = element.first_line
            stop = element.stop_line
            has_most_text = 2 * (cum_length[stop] - cum_length[start]) > cum_length[-1]
            wraps_main = (
                cum_main_lines[stop] > cum_main_lines[start] and not element.in_main
            )
            if not (
                wraps_main
                or (has_most_text and cum_headlines[stop] > cum_headlines[start])
            ):
                skip_to[start] = max(skip_to[start], stop)
        skip_ends = accumulate(skip_to, max)
        return [
            line
            for index, (line, end) in enumerate(zip(self._lines, skip_ends))
            if end <= index
        ]

    def _may_close(self, inline: Element) -> bool:
        affects_text = inline.is_furniture or inline.tag == "a"
        return affects_text or inline.container is self._open[-1].container

    def _pop(self) -> Element:
        if self._open[-1].tag in _BLOCK_TAGS:
            self._end_line()
        element = self._open.pop()
        element.stop_line = len(self._lines)
        self._open_by_tag[element.tag].pop()
        if element.is_furniture and element.tag in _BLOCK_TAGS:
            self._furniture.append(element)
        elif element.is_furniture:
            self._n_muting -= 1
        return element

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                length = max(len(text) - self._linked_length, 0)
                self._lines.append(Line(text, length, self._open[-1]))
            self._pieces, self._linked_length = [], 0


def _is_boilerplate(tag: str, attributes: dict[str, str], parent: Element) -> bool:
    if tag in ("html", "body", "main"):
        return False
    is_outside_content = not (parent.article or parent.in_main)
    if tag in _BOILERPLATE_TAGS or (tag == "header" and is_outside_content):
        return True
    # Per the HTML standard, a nested article is a comment on the outer article or related content.
    if tag == "article" and parent.article:
        return True
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        return True
    if tag in _HEADING_TAGS or not attributes:
        return False
    # Only match advert keywords on inline elements, where ``comment`` is more likely a code comment.
    keywords = _BOILERPLATE_WORDS if tag in _BLOCK_TAGS else _ADVERT_WORDS
    for name in " ".join(attributes.get(key, "") for key in _NAMING_ATTRIBUTES).split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if words and words[0] not in _MODIFIER_WORDS and not keywords.isdisjoint(words):
            return True
        if is_outside_content and tag in _BLOCK_TAGS and name in _PAGE_HEADERS:
            return True
    return attributes.get("aria-label", "").lower() in keywords

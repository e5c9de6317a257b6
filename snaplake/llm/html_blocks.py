"""Segment an HTML page into text blocks, each with its position in the DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level elements, whose start and end tags delimit text blocks.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is not part of the visible page content.
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Tags, roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
# Tags, roles, class names and ids that indicate an article container.
_ARTICLE_NAMES = frozenset(
    "article article-body content entry entry-content main main-content post post-body post-content story".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Start tags that implicitly close an element with an optional end tag, unless a nested list or table is open.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" and "tag-social" do not identify the element's role.
_QUALIFIER_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A DOM element. ``unseen``, ``in_link`` and ``article`` include state inherited from its ancestors."""

    tag: str
    parent: Element | None = None
    depth: int = 0
    furniture: bool = False
    unseen: bool = False
    in_link: bool = False
    article: Element | None = None
    # The nearest block-level ancestor of an inline element; None for block-level elements.
    holder: Element | None = None


@dataclass(eq=False)
class Block:
    """Text in ``element``. ``shared_depth`` is the depth of its lowest common ancestor with the previous block."""

    text: str
    link_density: float
    element: Element
    shared_depth: int


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's visible blocks and all its elements, both in document order. Tolerates malformed HTML."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, whereas HTMLParser rejects those it does not recognize.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._current = Element("html")
        self.blocks: list[Block] = []
        self.elements = [self._current]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._shared_depth = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not (self._current.unseen and self._current.holder):
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._holder().tag, ()):
                self._close(self._holder().tag)
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self.handle_data(" ")
            self._after_break = True
        elif tag == "a" and self._current.tag == "a":
            self._close(tag)
        if tag not in _VOID_TAGS:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._current.unseen:
            self._end_block()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._current.unseen:
            return
        self._pieces.append(data)
        self._after_break &= data.isspace()
        if self._current.in_link:
            self._linked_chars += len("".join(data.split()))

    def close(self) -> None:
        # Discard a truncated tag or comment left in the buffer so it is not emitted as text.
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.reset()
        super().close()
        self._end_block()

    def _holder(self) -> Element:
        return self._current.holder or self._current

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._current
        is_block = tag in _BLOCK_TAGS
        names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        element = Element(
            tag,
            parent,
            parent.depth + 1,
            tag in _BOILERPLATE_TAGS or _has_boilerplate_keyword(names),
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        element.unseen = parent.unseen or is_hidden or tag in _INVISIBLE_TAGS
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        is_article_descendant = (
            parent.article and parent.article.tag == "article" and tag != "article"
        )
        is_article = (
            is_block
            and not is_article_descendant
            and not _ARTICLE_NAMES.isdisjoint([tag, *names.split()])
        )
        element.article = element if is_article else parent.article
        element.holder = None if is_block else self._holder()
        self.elements.append(element)
        self._open_tags[tag] += 1
        self._current = element

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open_tags[closed_tag] -= 1
        if not self._pieces:
            self._shared_depth = min(self._shared_depth, self._current.depth)

    def _end_block(self) -> None:
        words = "".join(self._pieces).split()
        if words:
            text, container = " ".join(words), self._holder()
            link_density = self._linked_chars / (len(text) - len(words) + 1)
            self.blocks.append(Block(text, link_density, container, self._shared_depth))
            self._shared_depth = container.depth
        self._pieces, self._linked_chars, self._after_break = [], 0, False


def _has_boilerplate_keyword(names: str) -> bool:
    return not _BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, _NAME_TOKEN_PATTERN.findall(_QUALIFIER_PATTERN.sub("", names)))
    )

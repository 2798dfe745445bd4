"""Parse an HTML page into a tree of layout nodes and a list of text blocks.

A node is a layout element, or a block element with a class or id. Plain paragraphs, headings and
list items are content of their enclosing node. A node's id is a hash of the site and its path from
the root, so the same position has the same id across pages of a site.

Any input is parsed in linear time. Missing end tags are implied, and unmatched ones are ignored.
"""

import functools
import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# Node roles inferred from the markup. FURNITURE marks boilerplate.
PLAIN, ARTICLE, FURNITURE = range(3)

_RAW_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ARTICLE_TAGS = {"article", "main"}
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_WIDGET_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_LAYOUT_TAGS = {"div", "header", "section", *_ARTICLE_TAGS, *_BOILERPLATE_TAGS}
# Treated as layout outside an article and as content inside one.
_GRID_TAGS = set("ol table td tr ul".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _LAYOUT_TAGS | _GRID_TAGS | _HEADINGS
_BLOCK_TAGS |= set(
    "address blockquote caption center dd details dl dt fieldset figcaption".split()
)
_BLOCK_TAGS |= set(
    "figure hgroup hr legend li p pre summary tbody tfoot th thead".split()
)
# Elements that a start tag implicitly closes when innermost. Any block tag closes an open ``p``.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr"},
}
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sidebar sponsor sponsored "
    "subscribe".split()
)

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE) for tag in _RAW_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Modifier classes such as "has-sidebar" describe the page, not the element.
_MODIFIER = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")


@dataclass(slots=True)
class Node:
    """A layout node. Parents come before their children."""

    id: int
    parent: int
    role: int
    in_article: bool
    in_furniture: bool
    children: list[str] = field(
        default_factory=list
    )  # child block labels, in document order
    seen: dict[str, int] = field(default_factory=dict)  # child node count per label

    @property
    def style(self) -> int:
        """A hash of the node's structure: the ordered labels of its child blocks."""
        return _hash(" ".join(self.children))


class Block(NamedTuple):
    """A text block with whitespace collapsed."""

    node: int
    text: str
    link_chars: int


def parse(page: str, site: str) -> tuple[list[Node], list[Block]]:
    """Return a page's nodes and blocks, skipping text in scripts, styles and widgets like buttons."""
    builder, position = _LayoutBuilder(site), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            builder.text(page[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag in _RAW_END_TAG_PATTERNS:
            end_match = _RAW_END_TAG_PATTERNS[tag].search(page, position)
            position = end_match.start() if end_match else len(page)
        elif tag not in ("html", "head", "body"):
            builder.start(tag, attributes)
    builder.text(page[position:])
    builder.end_block()
    builder.unmark_wrappers()
    return builder.nodes, builder.blocks


class _OpenElement(NamedTuple):
    tag: str
    node: int
    silent: bool


class _LayoutBuilder:
    def __init__(self, site: str):
        self.nodes = [Node(_hash(site), -1, PLAIN, False, False)]
        self.blocks = []
        self._open = [_OpenElement("", 0, False)]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        self._landmarks: list[tuple[bool, int]] = []

    def text(self, text: str) -> None:
        if not self._open[-1].silent:
            self._parts.append(text := _decode(text))
            self._link_chars += len(text) * self._in_link

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self.text(" ")
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag not in _VOID_TAGS and not attributes.endswith("/"):
            skip_text = (
                tag in _WIDGET_TAGS
                or _classify_element(tag, attributes, True)[1] == FURNITURE
            )
            # Track other inline elements only to find the end tag that closes a skipped region.
            if skip_text or self._open[-1].silent:
                self._push(_OpenElement(tag, self._open[-1].node, True))

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag == "a" or tag in _LAYOUT_TAGS:
            self._in_link = False
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(Block(self._open[-1].node, text, link_chars))
            self._parts, self._link_chars = [], 0

    def unmark_wrappers(self) -> None:
        """Clear the boilerplate role from article wrappers, e.g. a page-wide form or unclosed menu.

        The article is located by the ``main`` element. Without one, use the first ``h1`` in an
        article or form, unless an article or ``h1`` exists outside all boilerplate.
        """
        is_heading, node = min(self._landmarks, default=(False, -1))
        if is_heading and not all(
            self.nodes[idx].in_furniture for _, idx in self._landmarks
        ):
            return
        while node >= 0:
            if self.nodes[node].role == FURNITURE:
                self.nodes[node].role = PLAIN
            node = self.nodes[node].parent

    def _start_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._pop()
        _, node, skip_text = self._open[-1]
        parent = self.nodes[node]
        label, role = _classify_element(tag, attributes, parent.in_article)
        parent.children.append(label)
        if tag in _VOID_TAGS:
            return
        is_layout = tag in _LAYOUT_TAGS or (tag in _GRID_TAGS and not parent.in_article)
        if is_layout or label != tag or role != PLAIN:
            parent.seen[label] = ordinal = parent.seen.get(label, 0) + 1
            flags = (
                parent.in_article or role == ARTICLE,
                parent.in_furniture or role == FURNITURE,
            )
            self.nodes.append(
                Node(_hash(f"{label} {ordinal}", parent.id), node, role, *flags)
            )
            node = len(self.nodes) - 1
        self._push(_OpenElement(tag, node, skip_text))

        is_content_landmark = (tag == "h1" or role == ARTICLE) and not self.nodes[
            node
        ].in_furniture
        is_wrapped_heading = tag == "h1" and (
            parent.in_article or self._open_tags["form"]
        )
        if tag == "main" or is_content_landmark or is_wrapped_heading:
            self._landmarks.append((tag != "main", node))

    def _push(self, element: _OpenElement) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag


@functools.lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[str, int]:
    """Return an element's label and role. Labels omit class and id digits, which vary by page."""
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    # Ignore heading ids, which are generated from the heading text.
    element_id = "" if tag in _HEADINGS else attrs.get("id", "")
    classes = _MODIFIER.sub("", attrs.get("class", ""))
    name = re.sub(r"\d+", "", "".join((classes.split() or [element_id])[:1]))

    words = set(re.findall("[a-z]+", f"{classes} {element_id} {attrs.get('role', '')}"))
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_page_header = not in_article and (tag == "header" or "header" in words)
    if (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or is_page_header
        or words & _BOILERPLATE_WORDS
    ):
        role = FURNITURE
    else:
        role = (
            ARTICLE
            if tag in _ARTICLE_TAGS or attrs.get("role") in _ARTICLE_TAGS
            else PLAIN
        )
    return f"{tag}.{name}" if name else tag, role


def _decode(text: str) -> str:
    try:
        return html.unescape(text)
    except (
        ValueError
    ):  # a numeric character reference exceeds Python's integer digit limit
        return html.unescape(re.sub(r"&#\d{100,};?", "�", text))


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1

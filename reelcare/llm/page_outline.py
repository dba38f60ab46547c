"""Parse a web page into text blocks and nodes whose keys match across pages of the same site."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# Importance weights inferred from an element's markup: boilerplate, neutral or article content.
FURNITURE, UNMARKED, ARTICLE = 0, 1, 2

# Bit flags for an element's ``marks``: inside an article; a heading, paragraph or part of a list or
# table; hidden; a landmark tag such as nav. The HAS_* flags mean that the element is or contains
# any heading, an h1, a table, an article, or the main element.
IN_ARTICLE = 1
IS_PROSE = 2
IS_HIDDEN = 4
IS_LANDMARK = 8
HAS_HEADING, HAS_HEADLINE, HAS_TABLE, HAS_ARTICLE, HAS_MAIN = _HELD = (
    16,
    32,
    64,
    128,
    256,
)

# HTML tag categories.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_INLINE_TAGS = frozenset("a b em font i ins label small span strong sub sup".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
_CONTAINER_TAGS = frozenset(
    "center details div fieldset hgroup section table tbody td tfoot th thead tr".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BLOCK_TAGS = (
    _PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | {"article", "header", "main"}
)
_TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
_TAGS_BY_FLAG = {
    IS_PROSE: _PROSE_TAGS | _TABLE_TAGS | {"header", "hgroup"},
    IS_LANDMARK: _BOILERPLATE_TAGS - {"form"} | {"header"},
    HAS_HEADING: _HEADING_TAGS,
    HAS_HEADLINE: {"h1"},
    HAS_TABLE: {"table"},
    IN_ARTICLE | HAS_ARTICLE: {"article"},
    IN_ARTICLE | HAS_MAIN: {"main"},
}
_FLAGS_BY_TAG = {
    tag: sum(flag for flag, tags in _TAGS_BY_FLAG.items() if tag in tags)
    for tag in _BLOCK_TAGS
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter"
    " notice popup promo related share sidebar sponsor sponsored subscribe".split()
)
# Names with these prefixes describe a state or topic, e.g. "has-sidebar" or "tag-cookies".
_STATE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-", "without-")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(
    r"(?<![\w-])(display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Node(NamedTuple):
    """A node in the site style tree. ``style`` is a hash of its child labels on one page."""

    key: int
    parent: int
    style: int
    weight: int
    marks: int


class Block(NamedTuple):
    """A text block and the index of its node."""

    node: int
    text: str


class Outline(NamedTuple):
    """A parsed page: distinct nodes (parents first) and text blocks in document order."""

    nodes: list[Node]
    blocks: list[Block]


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    label: str
    weight: int
    marks: int = 0
    children: list = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    is_unseen: bool = False


def outline(site: str, html: str) -> Outline:
    """Parse a page, tolerating malformed HTML, and assign a key to each element.

    Keys are derived from an element's parent, tag and classes, so all paragraphs of an article map
    to one node. If these are ambiguous for a container, its key also includes its position and its
    parent's style (the sequence of that parent's children).
    """
    parser = _OutlineParser()
    # HTMLParser fails on unknown marked sections and overlong numeric character references.
    # Rewrite them to match how browsers interpret them.
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.replace("<![", "<! [")))
    parser.close()
    nodes, index_by_key, index_by_element = [], {}, {}
    queue = [(parser.root, -1, site)]
    for element, parent_idx, name in queue:
        child_labels = [child.label for child in element.children]
        is_menu = (
            element.weight == UNMARKED and element.link_chars > 0.8 * element.chars
        )
        weight = FURNITURE if is_menu and not child_labels else element.weight
        key = _hash(f"{name} {weight}")
        style = _hash("/".join(child_labels))
        index_by_element[element] = idx = index_by_key.setdefault(key, len(nodes))
        if idx == len(nodes):
            nodes.append(Node(key, parent_idx, style, weight, element.marks))
        elif element.marks & ~nodes[idx].marks:
            nodes[idx] = nodes[idx]._replace(marks=nodes[idx].marks | element.marks)
        label_counts = Counter(child_labels) if child_labels else {}
        for child_idx, child in enumerate(element.children):
            is_ambiguous = child.label == child.tag or label_counts[child.label] > 1
            qualifier = (
                f"{style} {child_idx}"
                if is_ambiguous and child.tag in _CONTAINER_TAGS
                else ""
            )
            queue.append((child, idx, f"{key} {child.label} {qualifier}"))
    return Outline(
        nodes,
        [Block(index_by_element[element], text) for element, text in parser.blocks],
    )


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


class _OutlineParser(HTMLParser):
    """Builds the tree of block elements. Inline elements only contribute their text."""

    def __init__(self) -> None:
        super().__init__()
        self.root = _Element("body", "body", UNMARKED)
        self.blocks: list[tuple[_Element, str]] = []
        self._open = [self.root]
        self._open_tags = Counter()
        self._text: list[str] = []
        self._unseen = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_hidden_inline = tag in _INLINE_TAGS and (
            self._unseen or _is_hidden(dict(attrs))
        )
        if (
            is_hidden_inline
            or tag in _NON_TEXT_TAGS
            or (self._unseen and tag in _BLOCK_TAGS)
        ):
            self._push(_Element(tag, tag, FURNITURE, is_unseen=True))
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            parent = self._open[-1]
            parent.children.append(_build_element(tag, dict(attrs), parent.marks))
            self._push(parent.children[-1])
        elif tag in ("br", "hr"):
            self.handle_data(" ")
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._text.append(data)
            element = self._open[-1]
            num_chars = len(data.strip())
            element.chars += num_chars
            element.link_chars += num_chars * self._in_link

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._pop()
        self._end_block()

    def _push(self, element: _Element) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1
        self._unseen += element.is_unseen

    def _pop(self) -> str:
        if not self._unseen:
            self._end_block()
            self._in_link = False
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._unseen -= element.is_unseen
        self._open[-1].marks |= element.marks & sum(_HELD)
        return element.tag

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append((self._open[-1], text))
            self._text.clear()


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    return "hidden" in attrs or bool(_HIDING_STYLE.search(attrs.get("style") or ""))


def _build_element(
    tag: str, attrs: dict[str, str | None], parent_flags: int
) -> _Element:
    """Build an element, deriving its label, weight and flags from the markup.

    Labels omit digits, which are usually page-specific item numbers, and heading ids, which just
    repeat the heading text (e.g. "related-work").
    """
    label_attrs = ("class", "role") if tag in _HEADING_TAGS else ("id", "class", "role")
    names = " ".join(attrs.get(attr) or "" for attr in label_attrs).split()
    filtered_names = " ".join(
        name for name in names if not name.startswith(_STATE_PREFIXES)
    )
    words = [word.lower() for word in _NAME_WORD.findall(filtered_names)]
    flags = (
        _FLAGS_BY_TAG[tag] | parent_flags & IN_ARTICLE | IS_HIDDEN * _is_hidden(attrs)
    )
    if attrs.get("role") == "main":
        flags |= _FLAGS_BY_TAG["main"]
    if (
        tag in _BOILERPLATE_TAGS
        or flags & IS_HIDDEN
        or (tag == "header" and not flags & IN_ARTICLE)
    ):
        weight = FURNITURE
    elif not (flags & HAS_MAIN or _BOILERPLATE_NAMES.isdisjoint(words)):
        weight = FURNITURE
    else:
        weight = ARTICLE if flags & IN_ARTICLE else UNMARKED
    return _Element(tag, " ".join([tag, *words]), weight, flags)

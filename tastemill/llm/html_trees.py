"""Parse HTML pages into trees of text blocks, dropping what the markup identifies as boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from tastemill.llm.tree_matching import TEXT

HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
PROSE_TAGS = HEADING_TAGS | {TEXT, "p", "ul", "ol", "dl", "pre", "blockquote"}
# Label suffix for an element whose class, id or role suggests that it may be boilerplate.
BOILERPLATE_HINT = ".?"

# HTML elements by kind: inline, ignored (void or page-level wrappers), and breaks.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
# Open elements that a start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation "
    "newsletter notice popup promo related share sidebar social sponsor sponsored subscribe".split()
)
# Advert words also apply to inline elements; comment words never name an article wrapper.
_ADVERT_WORDS = frozenset("ad ads advert advertisement".split())
_COMMENT_WORDS = frozenset(["comment", "comments"])
# Words that only describe boilerplate's position or form, as in "left-sidebar" or "comment-list".
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container content form icons "
    "inner item items left link links list main page panel post posts primary reader right section "
    "site slot stories text thread tools top unit user widget wrap wrapper".split()
)
# Beyond this depth, plain elements are merged into their ancestor; beyond twice this, all are.
_PLAIN_DEPTH = 64
_LANDMARK_TAGS = frozenset(["article", "main", "header", "h1"])

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
      |(script|style|title|textarea|noscript|template|iframe|svg)(?![\w-])
       (?:[^>]*/>|.*?(?:</\1\s*>|\Z))
      |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      |[!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LETTERS_PATTERN = re.compile("[a-z]+")


class PageOutline(NamedTuple):
    """A page's tree ``shape``, each block's text and link character count, and each leaf's blocks.

    A shape is ``[label, children]``. A run of identical siblings is collapsed to the first, the
    last and one node for all those in between, so articles of different lengths share a shape.
    """

    shape: list
    texts: list[str]
    link_chars: list[int]
    leaves: list[list[int]]


class _Element:
    """A parsed HTML element.

    ``furniture`` holds the words of class, id and role names that clearly denote boilerplate.
    ``is_hidden`` marks elements that are dropped regardless of those names.
    """

    __slots__ = (
        "tag",
        "label",
        "children",
        "depth",
        "is_hidden",
        "furniture",
        "holds",
        "prose",
    )

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        self.label = tag
        self.children = []
        self.depth = 0
        self.is_hidden = tag in _BOILERPLATE_TAGS
        self.furniture = {tag} & {"form"}
        self.holds, self.prose = {tag} & _LANDMARK_TAGS, 0
        if attributes:
            attrs = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
            style = attrs.get("style", "").replace(" ", "")
            self.is_hidden |= "hidden" in attrs or "display:none" in style
            names = " ".join(attrs.get(attr, "") for attr in ("class", "id", "role"))
            words = _LETTERS_PATTERN.findall(names)
            self.label = ".".join([tag, *words[:1]])
            if not _BOILERPLATE_WORDS.isdisjoint(words) and tag not in HEADING_TAGS:
                self.label += BOILERPLATE_HINT
                for name_words in (
                    set(_LETTERS_PATTERN.findall(name)) for name in names.split()
                ):
                    if (
                        name_words & _BOILERPLATE_WORDS
                        and name_words - _LAYOUT_WORDS <= _BOILERPLATE_WORDS
                    ):
                        self.furniture |= name_words

    def is_furniture(self, page_prose_chars: int) -> bool:
        """Return whether this element is boilerplate.

        The name alone is not enough: article wrappers are often named after adjacent boilerplate.
        """
        if not self.furniture or self.holds & {"h1", "main"}:
            return False
        may_wrap_article = (
            "article" in self.holds or not self.furniture <= _BOILERPLATE_WORDS
        )
        return (
            bool(self.furniture & _COMMENT_WORDS)
            or not may_wrap_article
            or 2 * self.prose < page_prose_chars
        )


def outline(html: str) -> PageOutline:
    """Parse any string as HTML, dropping elements that the markup identifies as boilerplate.

    Entities are decoded, and whitespace within a block is collapsed to single spaces.
    """
    builder = _TreeBuilder()
    parts = _MARKUP_PATTERN.split(html)
    builder.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        *[parts[offset::5] for offset in (2, 3, 4, 5)]
    ):
        if slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    prose_chars = [
        len(text) - link_chars
        for text, link_chars in zip(builder.texts, builder.link_chars)
    ]
    shape, leaves = _collapse_element(
        builder.open_elements[0], prose_chars, sum(prose_chars), in_article=False
    )
    return PageOutline(shape, builder.texts, builder.link_chars, leaves)


class _TreeBuilder:
    """Builds a tree with block elements as nodes and the indices of text blocks as leaves."""

    def __init__(self):
        self.open_elements = [_Element("page")]
        self.texts = []
        self.link_chars = []
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._muted = []
        self._n_open = Counter()

    def open(self, tag: str, attributes: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes
            element = _Element(tag, attributes)
            if self._muted or element.is_hidden or element.furniture & _ADVERT_WORDS:
                self._muted.append(tag)
        elif tag in _BREAK_TAGS:
            self.end_block()
        elif tag not in _IGNORED_TAGS:
            self.end_block()
            stack = self.open_elements
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while stack[-1].tag == "p" or stack[-1].tag in implied_end_tags:
                self._pop()
            self._push(_Element(tag, attributes))

    def close(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link &= tag != "a"
            while tag in self._muted and self._muted.pop() != tag:
                continue
        elif tag not in _IGNORED_TAGS:
            self.end_block()
            self._in_link, self._muted = False, []
            while self._n_open[tag] and self._pop() != tag:
                continue

    def add_text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(unescape(text))
            self._linked += self._in_link * len(self._pieces[-1])

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.open_elements[-1].children.append(len(self.texts))
                self.texts.append(text)
                self.link_chars.append(min(self._linked, len(text)))
            self._pieces, self._linked = [], 0

    def _push(self, element: _Element) -> None:
        parent = self.open_elements[-1]
        is_boilerplate = element.is_hidden or element.furniture
        max_depth = _PLAIN_DEPTH * (2 if is_boilerplate or element.holds else 1)
        element.depth = parent.depth + (parent.depth < max_depth)
        if element.depth > parent.depth:
            parent.children.append(element)
        elif not is_boilerplate:
            element.children = parent.children
        self.open_elements.append(element)
        self._n_open[element.tag] += 1

    def _pop(self) -> str:
        tag = self.open_elements.pop().tag
        self._n_open[tag] -= 1
        return tag


def _collapse_element(
    element: _Element, prose_chars: list[int], page_prose_chars: int, in_article: bool
) -> tuple[list, list[list[int]]]:
    """Return an element's shape and each leaf's blocks. Boilerplate and empty elements have no leaves."""
    shapes, leaves, children = [], [], []
    in_article |= element.tag in ("article", "main")
    if not element.is_hidden and (in_article or element.tag != "header"):
        for child in element.children:
            if isinstance(child, int):
                children.append(([TEXT, []], [[child]]))
                element.prose += prose_chars[child]
            elif (
                collapsed := _collapse_element(
                    child, prose_chars, page_prose_chars, in_article
                )
            )[1]:
                children.append(collapsed)
                element.holds |= child.holds
                element.prose += child.prose
    if not element.is_furniture(page_prose_chars):
        for shape, run in groupby(children, itemgetter(0)):
            run = [child_leaves for _, child_leaves in run]
            if len(run) > 3:
                middle = [
                    [block for leaf in aligned_leaves for block in leaf]
                    for aligned_leaves in zip(*run[1:-1])
                ]
                run = [run[0], middle, run[-1]]
            shapes += [shape] * len(run)
            leaves += [leaf for child_leaves in run for leaf in child_leaves]
    return [element.label, shapes], leaves

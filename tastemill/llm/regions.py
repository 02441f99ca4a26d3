"""Classify the leaves of a page layout as main text, using slot statistics from a host's articles.

Constant slots are boilerplate and have zero weight, so the main region is the one with the most
varying text, chosen among the ``article`` or ``main`` elements if there are any. Everything outside
it is dropped. Inside it, being constant only removes the boilerplate surrounding the article, never
a heading, the article itself or any part of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

from tastemill.llm.html_trees import HEADING_TAGS, BOILERPLATE_HINT, PROSE_TAGS
from tastemill.llm.tree_matching import TEXT, Node

_ARTICLES_PER_BOILERPLATE_TEXT = 10
_MAX_LINK_DENSITY = 0.5
# Tags that hold authored content, as opposed to template containers.
_CONTENT_TAGS = PROSE_TAGS - {TEXT} | {"table", "figure"}


class SlotStats(NamedTuple):
    """Per-slot counts of articles, distinct texts, and total and link characters in those texts."""

    n_stories: int
    n_texts: int
    chars: int
    links: int

    @property
    def is_constant(self) -> bool:
        """Whether multiple articles share one text, or there are at least ten articles per text."""
        max_texts = max(1, self.n_stories // _ARTICLES_PER_BOILERPLATE_TEXT)
        return self.n_stories > 1 and self.n_texts <= max_texts

    @property
    def is_prose(self) -> bool:
        """Whether the slot is neither constant nor mostly links."""
        return not self.is_constant and self.links <= _MAX_LINK_DENSITY * self.chars

    @property
    def weight(self) -> float:
        """Non-link characters in the slot's distinct texts, averaged per article."""
        return (self.chars - self.links) / self.n_stories


def main_text_mask(tree: Node, slots: list[SlotStats]) -> list[bool]:
    """Return one boolean per leaf, true if the leaf is main text."""
    weights = [slot.weight * slot.is_prose for slot in slots]
    if not any(weights):
        weights = [slot.weight for slot in slots]
    landmarks = _find_outermost_by_tag(tree, {"article"}) or _find_outermost_by_tag(
        tree, {"main"}
    )
    if landmarks:
        region = max(landmarks, key=lambda node: _subtree_weight(node, weights))
    else:
        region = _find_main_region(tree, weights)
    content_leaves = [leaf for leaf in region.leaves if weights[leaf]]
    if not content_leaves:
        return [bool(landmarks) and leaf in region.leaves for leaf in tree.leaves]

    protected = _leaf_indices(
        _find_outermost_by_tag(region, _CONTENT_TAGS if landmarks else HEADING_TAGS)
    )
    hinted = _leaf_indices(
        _find_nodes(region, lambda node: node.label.endswith(BOILERPLATE_HINT))
    )

    def is_main_text(leaf: int, slot: SlotStats) -> bool:
        if leaf in hinted:
            return slot.is_prose
        in_content_span = content_leaves[0] <= leaf <= content_leaves[-1]
        return (
            in_content_span
            or leaf in protected
            or (bool(landmarks) and not slot.is_constant)
        )

    return [
        leaf in region.leaves and is_main_text(leaf, slot)
        for leaf, slot in enumerate(slots)
    ]


def _find_main_region(node: Node, weights: list[float]) -> Node:
    """Descend while one child container has most of the weight and no article content would be lost.

    Such content is a sibling heading, or a same-label sibling of a text-only container.
    """
    heaviest = max(node.children, key=lambda child: _subtree_weight(child, weights))
    siblings = [
        c for c in node.children if c is not heaviest and _subtree_weight(c, weights)
    ]
    is_paragraph = heaviest.tag in PROSE_TAGS or (
        all(child.tag == TEXT for child in heaviest.children)
        and any(sibling.label == heaviest.label for sibling in siblings)
    )
    dominates = 2 * _subtree_weight(heaviest, weights) > _subtree_weight(node, weights)
    if (
        is_paragraph
        or not dominates
        or any(sibling.tag in HEADING_TAGS for sibling in siblings)
    ):
        return node
    return _find_main_region(heaviest, weights)


def _find_outermost_by_tag(node: Node, tags: set[str] | frozenset[str]) -> list[Node]:
    return list(_find_nodes(node, lambda descendant: descendant.tag in tags))


def _find_nodes(node: Node, predicate: Callable[[Node], bool]) -> Iterator[Node]:
    for child in node.children:
        yield from [child] if predicate(child) else _find_nodes(child, predicate)


def _leaf_indices(nodes: Iterator[Node] | list[Node]) -> set[int]:
    return {leaf for node in nodes for leaf in node.leaves}


def _subtree_weight(node: Node, weights: list[float]) -> float:
    return sum(weights[node.leaves.start : node.leaves.stop])

"""Simple tree matching (Yang, 1991): the maximum order-preserving matching of two trees' nodes.

Pages contain many repeated subtrees, so matches are memoized per pair of distinct subtrees and
identical subtrees need no search. Long child sequences are aligned with vectorized operations in
linear space.
"""

from __future__ import annotations

from itertools import takewhile
from typing import NamedTuple

import numpy as np

TEXT = "#text"

# A matching's score holds the node count in the high bits. The low bits break ties, preferring
# matchings that pair the first children with each other, and then the last children.
_NODE, _FIRSTS, _LASTS = 1 << 32, 2, 1


class Node(NamedTuple):
    """A shape tree node with its subtree's leaf indices, node count and hash (``kind``)."""

    label: str
    children: list[Node]
    leaves: range
    size: int
    kind: int

    @classmethod
    def of(cls, shape: list, first_leaf: int = 0) -> Node:
        """Build a tree from a nested ``[label, children]`` shape."""
        label = shape[0]
        children = []
        end = first_leaf + (shape[0] == TEXT)
        for child in shape[1]:
            children.append(cls.of(child, end))
            end = children[-1].leaves.stop
        size = 1 + sum(c.size for c in children)
        subtree_hash = hash((label, *[c.kind for c in children]))
        return cls(label, children, range(first_leaf, end), size, subtree_hash)

    @property
    def tag(self) -> str:
        """The element's tag name."""
        return self.label.partition(".")[0]


def match_trees(left: Node, right: Node) -> tuple[int, list[tuple[int, int]]]:
    """Return the number of matched nodes and the matched leaf pairs of an optimal matching."""
    matcher = _TreeMatcher()
    return matcher.match(left, right)[0] // _NODE, matcher.leaf_pairs(left, right)


class _TreeMatcher:
    def __init__(self):
        self._known: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def match(self, left: Node, right: Node) -> tuple[int, list[tuple[int, int]]]:
        """Return the optimal matching's score and the index pairs of its matched children."""
        if left.label != right.label:
            return 0, []
        if (left.kind, right.kind) not in self._known:
            left_children = left.children
            right_children = right.children
            pairs = self._pair_children(left_children, right_children)
            score = _NODE + sum(
                self._worth(left_children, i, right_children, j) for i, j in pairs
            )
            self._known[left.kind, right.kind] = score, pairs
        return self._known[left.kind, right.kind]

    def leaf_pairs(self, left: Node, right: Node) -> list[tuple[int, int]]:
        if left.kind == right.kind:
            return list(zip(left.leaves, right.leaves))
        child_pairs = [
            (left.children[i], right.children[j]) for i, j in self.match(left, right)[1]
        ]
        return [
            pair for child_pair in child_pairs for pair in self.leaf_pairs(*child_pair)
        ]

    def _worth(self, left: list[Node], i: int, right: list[Node], j: int) -> int:
        score = self.match(left[i], right[j])[0]
        are_last = i + 1 == len(left) and j + 1 == len(right)
        return score and score + _FIRSTS * (i == j == 0) + _LASTS * are_last

    def _pair_children(
        self, left: list[Node], right: list[Node]
    ) -> list[tuple[int, int]]:
        """Align two child lists and return the matched index pairs.

        A common prefix is part of some optimal matching, so it is paired directly. The last
        children are always left to the alignment.
        """
        prefix_range = range(min(len(left), len(right)) - 1)
        start = len(
            list(takewhile(lambda i: left[i].kind == right[i].kind, prefix_range))
        )
        (rows, row_indices), (columns, column_indices) = _assign_subtree_ids(
            left, start
        ), _assign_subtree_ids(right, start)
        scores = [
            [self._worth(left, i, right, j) for j in column_indices]
            for i in row_indices
        ]
        aligned = _align_sequences(np.array(scores, np.int64), rows, columns)
        return [(i, i) for i in range(start)] + [
            (start + i, start + j) for i, j in aligned
        ]


def _assign_subtree_ids(nodes: list[Node], start: int) -> tuple[np.ndarray, list[int]]:
    """Return an ID for each node from ``start`` on, and one representative node index per ID.

    Identical subtrees share an ID, except for the first and last nodes, which get their own.
    """
    endpoints = (0, len(nodes) - 1)
    indices = range(start, len(nodes))
    keys = [(nodes[i].kind, i if i in endpoints else None) for i in indices]
    index_by_key = dict(zip(keys, indices))
    id_by_key = {key: subtree_id for subtree_id, key in enumerate(index_by_key)}
    return np.array([id_by_key[key] for key in keys], int), list(index_by_key.values())


def _align_sequences(
    scores: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> list[tuple[int, int]]:
    """Return the order-preserving index pairs with the highest total score (Hirschberg, 1975)."""
    if not len(rows) or not len(columns):
        return []
    if len(rows) == 1:
        row_scores = scores[rows[0], columns]
        return [(0, int(row_scores.argmax()))] if row_scores.any() else []
    mid = len(rows) // 2
    prefix_scores = _compute_prefix_scores(scores, rows[:mid], columns)
    split = int(
        np.argmax(
            prefix_scores
            + _compute_prefix_scores(scores, rows[mid:][::-1], columns[::-1])[::-1]
        )
    )
    suffix_pairs = [
        (mid + i, split + j)
        for i, j in _align_sequences(scores, rows[mid:], columns[split:])
    ]
    return _align_sequences(scores, rows[:mid], columns[:split]) + suffix_pairs


def _compute_prefix_scores(
    scores: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the best alignment score of all rows against each prefix of the columns."""
    best = np.zeros(len(columns) + 1, np.int64)
    for row in rows:
        np.maximum.accumulate(
            np.maximum(best[1:], best[:-1] + scores[row][columns]), out=best[1:]
        )
    return best

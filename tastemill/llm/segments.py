"""Pigeonhole signatures for exact Jaccard joins (Deng, Li, Wen and Feng, 2015).

Two similar sets differ in at most H elements. Hash the universe into segments and allocate each
segment 0, 1 or 2 units, H + 1 in total. Then in some segment the sets differ in fewer elements than
it has units: their subsets there are equal, or equal after deleting one element from either. Any
allocation is valid, so each set allocates its units to the segments where the fewest other sets
match. This avoids empty segments and those that contain only boilerplate.

Sets are grouped into size bands, and the band determines the number of segments. A set is indexed
in its own band, and probes that band and the feasible lower bands for candidates no larger than it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tastemill.llm.batches import sizes_to_offsets, run_start_mask

# An entry's slot is its segment index within the set, followed by these flag bits: the subset has
# one element deleted; it belongs to the set's own band; it is empty; its signature is known to be hot.
DELETION, INDEXED, EMPTY, CROWDED = 1, 2, 4, 8
FLAG_BITS = 4
# Assumed lengths of posting lists that are too long to count in a single shard.
_CROWDED_COST, _EMPTY_COST = 1 << 20, 1 << 30

# A segment's deletion neighbourhood costs one entry per element, so only the leading segments have
# one and can take a second unit: 1 / _DEEP_SHARE of the segments, and at least _MIN_DEEP.
_DEEP_SHARE, _MIN_DEEP = 8, 12


@dataclass(frozen=True)
class SizeBand:
    """A band's maximum set size and segment count, and the units a given set must allocate in it."""

    largest: int
    n_segments: int
    n_units: int

    @property
    def n_deep(self) -> int:
        """The number of segments that have a deletion neighbourhood."""
        return min(self.n_segments, max(_MIN_DEEP, self.n_segments // _DEEP_SHARE))


def get_size_bands(size: int, threshold: Fraction) -> Iterator[SizeBand]:
    """Yield the bands that can hold a match of at most ``size`` elements, the set's own band last."""
    numer, denom = threshold.as_integer_ratio()
    max_size = 0
    while max_size < size:
        max_size = max_size * 3 // 2 + 1
        if max_size * denom >= size * numer:
            max_distance = (
                (size + min(size, max_size)) * (denom - numer) // (denom + numer)
            )
            yield SizeBand(
                max_size, max_size * (denom - numer) // numer + 1, max_distance + 1
            )


def entries(elements: np.ndarray, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures and slots of a non-empty set of random 64-bit integers.

    A subset's signature is the sum of its elements plus a per-segment constant, so deleting an
    element is a subtraction.
    """
    signatures, slots, offset = [], [], 0
    for band in get_size_bands(len(elements), threshold):
        flags = INDEXED if band.largest >= len(elements) else 0
        segment_ids = np.arange(band.n_segments)
        element_segments = (elements % band.n_segments).view(np.int64)
        sums = np.zeros(band.n_segments, np.uint64)
        np.add.at(sums, element_segments, elements)
        is_deletable = element_segments < band.n_deep
        element_segments = element_segments[is_deletable]
        subset_sums = np.concatenate(
            [sums, sums[element_segments] - elements[is_deletable]]
        )
        segment_ids = np.concatenate([segment_ids, element_segments])
        band_slots = (segment_ids + offset) << FLAG_BITS | np.where(
            subset_sums, flags, flags | EMPTY
        )
        band_slots[band.n_segments :] |= DELETION
        signatures.append(
            subset_sums.view(np.int64) + (2 * segment_ids + (band.largest << 32))
        )
        slots.append(band_slots)
        offset += band.n_segments
    return np.concatenate(signatures), np.concatenate(slots, dtype=np.int32)


def count_signature_matches(
    signatures: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return whether each entry matches another, and the lengths of the posting lists it would probe.

    Entries must be sorted by signature. The two lengths count the other indexed entries that are
    whole subsets and deletions, respectively. Two deletions never match.
    """
    group_ids = np.cumsum(run_start_mask(signatures)) - 1

    def count_others(mask: np.ndarray) -> np.ndarray:
        return np.bincount(group_ids[mask], minlength=len(group_ids))[group_ids] - mask

    is_whole = slots & DELETION == 0
    is_indexed = slots & INDEXED > 0
    is_hot = slots & (CROWDED | EMPTY) > 0
    is_hot |= count_others(is_hot) > 0
    assumed_cost = np.where(slots & EMPTY, _EMPTY_COST, is_hot * _CROWDED_COST)
    n_whole = count_others(is_indexed & is_whole) + assumed_cost
    n_deletions = (count_others(is_indexed & ~is_whole) + assumed_cost) * is_whole
    is_probe_target = is_indexed & (
        count_others(is_whole) + is_whole * count_others(~is_whole) > 0
    )
    return is_probe_target | (n_whole + n_deletions > 0), n_whole, n_deletions


def choose_posting_lists(
    size: int,
    signatures: np.ndarray,
    slots: np.ndarray,
    n_whole: np.ndarray,
    n_deletions: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posting lists a set probes under its cheapest allocation, and those it belongs to.

    Entries without a match may be omitted from the input. The key of a signature's deletion list is
    the key of its whole-subset list plus one.
    """
    bands = list(get_size_bands(size, threshold))
    offsets = sizes_to_offsets([band.n_segments for band in bands])
    segment_ids = slots >> FLAG_BITS
    is_deletion = slots & DELETION
    one_unit_cost = np.bincount(segment_ids, n_whole * (1 - is_deletion), offsets[-1])
    # The second unit's cost includes the first's, so it is never selected on its own.
    two_unit_cost = np.bincount(segment_ids, n_whole + n_deletions, offsets[-1])
    allocation = []
    for band, start in zip(bands, offsets):
        costs = [
            one_unit_cost[start : start + band.n_segments],
            two_unit_cost[start : start + band.n_deep],
        ]
        selected = np.argsort(np.concatenate(costs), kind="stable")[: band.n_units]
        allocation.append(
            np.bincount(selected % band.n_segments, minlength=band.n_segments)
        )
    units = np.concatenate(allocation)[segment_ids]
    probes = [
        signatures[(units > is_deletion) & (n_whole > 0)],
        signatures[(units == 2) & (n_deletions > 0)] + 1,
    ]
    return np.concatenate(probes), (signatures + is_deletion)[slots & INDEXED > 0]

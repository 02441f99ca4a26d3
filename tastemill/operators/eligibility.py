"""Arrow kernels for negative sampling that process batches of users against one block of items.

An item is eligible for a user if it is not in ``seen`` and shares no tag with their ``profile``.
Items with the same tag set are stored contiguously, so a user's eligible items form a few ranges
minus their seen items. They are counted and sampled by offset into those ranges, without ever
being materialized.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.functions.arrow import find_list_matches, to_array, to_matrix
from tastemill.functions.draws import random_key_array, permute_indices

Batches = Iterable[pa.RecordBatch]

_CELLS_PER_CHUNK = 1 << 22
_SAMPLES_PER_CHUNK = 1 << 18
# Spark may send Arrow large_string values, but accepts only the plain string type as output.
_TAGS_TYPE = pa.list_(pa.string())


def add_profiles(block: pa.Table, histories: Batches) -> Iterator[pa.RecordBatch]:
    """Replace each user's ``profile_items`` with ``profile``, the distinct tags of those items."""
    items = _ItemBlock(block)
    for users in items.in_chunks(histories):
        rows, item_idx = find_list_matches(users["profile_items"], items.ids)
        tag_bitmaps = _union_per_row(
            len(users), rows, items.tags_of_set[items.set_of[item_idx]]
        )
        rows, tag_idx = np.nonzero(np.unpackbits(tag_bitmaps, axis=1))
        offsets = np.searchsorted(rows, np.arange(len(users) + 1)).astype(np.int32)
        profiles = pa.ListArray.from_arrays(offsets, items.tags.take(tag_idx))
        yield users.drop_columns(["profile_items"]).append_column("profile", profiles)


def add_counts(block: pa.Table, profiled: Batches) -> Iterator[pa.RecordBatch]:
    """Add the counts ``eligible_here`` and ``holes_here`` (seen but otherwise eligible items)."""
    items = _ItemBlock(block)
    for users in items.in_chunks(profiled):
        candidates = _CandidateRanges(items, users)
        profiles = users["profile"].cast(_TAGS_TYPE)
        users = users.drop_columns(["profile"]).append_column("profile", profiles)
        users = users.append_column("eligible_here", pa.array(candidates.n_eligible))
        yield users.append_column("holes_here", pa.array(candidates.n_holes))


def add_both(block: pa.Table, histories: Batches) -> Iterator[pa.RecordBatch]:
    """Add profiles and counts in one pass, for a block that contains all items."""
    return add_counts(block, add_profiles(block, histories))


def route_picks(seed: int, requests: Batches) -> Iterator[pa.RecordBatch]:
    """Draw ``quota`` samples per user and emit one row per user and sampled block.

    ``choices`` holds the user's eligible item count per block. It and ``quota`` are replaced by
    ``block``, ``places`` (offsets into that block's eligible items) and ``turns`` (draw indices).
    """
    for batch in requests:
        chunk_ids = to_array(batch["quota"]).cumsum() // _SAMPLES_PER_CHUNK
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            yield _route_draws_to_blocks(seed, batch.slice(start, end - start))


def find_picks(block: pa.Table, routed: Batches) -> Iterator[pa.RecordBatch]:
    """Resolve the draws routed to this block to ``user_id, draw_no, item_id, fallback``."""
    items = _ItemBlock(block)
    for users in items.in_chunks(routed):
        rows = to_array(pc.list_parent_indices(users["places"]))
        item_idx = _CandidateRanges(items, users).slots(
            rows, to_array(users["places"].flatten())
        )
        yield pa.record_batch(
            {
                "user_id": users["user_id"].take(rows),
                "draw_no": (to_array(users["turns"].flatten()) + 1).astype(np.int32),
                "item_id": items.ids.take(item_idx),
                "fallback": users["fallback"].take(rows),
            }
        )


def pick_items(
    seed: int, block: pa.Table, requests: Batches
) -> Iterator[pa.RecordBatch]:
    """Route and resolve draws in one pass, for a block that contains all items."""
    return find_picks(block, route_picks(seed, requests))


def _route_draws_to_blocks(seed: int, users: pa.RecordBatch) -> pa.RecordBatch:
    """Draw offsets and group them by block. They repeat only if a user has too few candidates."""
    quotas = to_array(users["quota"])
    block_counts = to_matrix(users["choices"], "i8")
    rows = np.repeat(np.arange(len(users)), quotas)
    draw_idx = np.arange(len(rows)) - (quotas.cumsum() - quotas)[rows]
    user_ids = to_array(users["user_id"])[rows]
    n_eligible = block_counts.sum(axis=1)[rows]
    offsets = permute_indices(seed, "pick", user_ids, draw_idx % n_eligible, n_eligible)
    redraw = np.flatnonzero(quotas[rows] > n_eligible)
    offsets[redraw] = (
        random_key_array(seed, "pick again", user_ids[redraw], draw_idx[redraw])
        % n_eligible[redraw]
    )

    starts = block_counts.cumsum() - block_counts.ravel()
    offsets += starts[rows * block_counts.shape[1]]
    user_block_idx = np.searchsorted(starts, offsets, side="right") - 1
    order = np.argsort(user_block_idx, kind="stable")
    group_starts = np.flatnonzero(np.diff(user_block_idx[order], prepend=-1))
    user_idx, block_ids = np.divmod(
        user_block_idx[order[group_starts]], block_counts.shape[1]
    )
    routed = users.drop_columns(["choices", "quota"]).take(user_idx)
    routed = routed.drop_columns(["profile"]).append_column(
        "profile", routed["profile"].cast(_TAGS_TYPE)
    )
    routed = routed.append_column("block", pa.array(block_ids, pa.int32()))
    for name, values in {
        "places": offsets - starts[user_block_idx],
        "turns": draw_idx,
    }.items():
        list_array = pa.ListArray.from_arrays(
            np.append(group_starts, len(order)), values[order]
        )
        routed = routed.append_column(name, list_array)
    return routed


class _ItemBlock:
    """A block of ``item_id, tags`` sorted by tag set, with bitmaps between tag sets and tags."""

    def __init__(self, block: pa.Table):
        item_tags = block["tags"].cast(_TAGS_TYPE)
        sort_key = pc.binary_join(item_tags, "|")
        block = pa.table(
            {"item_id": block["item_id"], "tags": item_tags, "key": sort_key}
        )
        block = block.sort_by([("key", "ascending"), ("item_id", "ascending")])
        self.ids = block["item_id"].combine_chunks()
        self.set_of = to_array(
            block["key"].combine_chunks().dictionary_encode().indices
        )
        self.set_sizes = np.bincount(self.set_of)
        self.first_slots = self.set_sizes.cumsum() - self.set_sizes
        tag_sets = block["tags"].take(self.first_slots)
        self.tags = pc.unique(pc.list_flatten(tag_sets))
        set_idx, tag_idx = find_list_matches(tag_sets, self.tags)
        self.tags_of_set = _build_bitmaps(
            set_idx, tag_idx, len(tag_sets), len(self.tags)
        )
        self.sets_of_tag = _build_bitmaps(
            tag_idx, set_idx, len(self.tags), len(tag_sets)
        )

    def in_chunks(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        step = max(1, _CELLS_PER_CHUNK // max(len(self.ids), len(self.tags)))
        return (
            batch.slice(i, step)
            for batch in batches
            for i in range(0, len(batch), step)
        )


class _CandidateRanges:
    """A batch of users' candidate ranges, concatenated into one index that skips seen items."""

    def __init__(self, items: _ItemBlock, users: pa.RecordBatch):
        n_users, n_sets = len(users), len(items.set_sizes)
        rows, tag_idx = find_list_matches(users["profile"], items.tags)
        excluded_sets = _union_per_row(n_users, rows, items.sets_of_tag[tag_idx])
        is_candidate = (
            np.unpackbits(~excluded_sets, axis=1, count=n_sets).view(bool).ravel()
        )
        ranges = np.flatnonzero(is_candidate)
        self._starts = np.append(0, items.set_sizes[ranges % n_sets].cumsum())
        self._to_slot = items.first_slots[ranges % n_sets] - self._starts[:-1]

        rows, item_idx = find_list_matches(users["seen"], items.ids)
        user_set_idx = rows * n_sets + items.set_of[item_idx]
        in_range = is_candidate[user_set_idx]
        seen_idx = np.sort(
            item_idx[in_range]
            - self._to_slot[np.searchsorted(ranges, user_set_idx[in_range])]
        )
        self._eligible_before_hole = seen_idx - np.arange(len(seen_idx))

        user_starts = self._starts[
            np.searchsorted(ranges, np.arange(n_users + 1) * n_sets)
        ]
        self._eligible_before_user = user_starts - np.searchsorted(
            seen_idx, user_starts
        )
        self.n_eligible = np.diff(self._eligible_before_user)
        self.n_holes = np.diff(user_starts) - self.n_eligible

    def slots(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Map offsets into each user's eligible items to item indices in the block."""
        eligible_idx = self._eligible_before_user[rows] + offsets
        flat_idx = eligible_idx + np.searchsorted(
            self._eligible_before_hole, eligible_idx, side="right"
        )
        return (
            flat_idx
            + self._to_slot[np.searchsorted(self._starts, flat_idx, side="right") - 1]
        )


def _build_bitmaps(
    rows: np.ndarray, bits: np.ndarray, n_rows: int, n_bits: int
) -> np.ndarray:
    bitmaps = np.zeros((n_rows, n_bits // 8 + 1), np.uint8)
    np.bitwise_or.at(bitmaps, (rows, bits // 8), (128 >> bits % 8).astype(np.uint8))
    return bitmaps


def _union_per_row(
    n_rows: int, sorted_rows: np.ndarray, bitmaps: np.ndarray
) -> np.ndarray:
    group_starts = np.flatnonzero(np.diff(sorted_rows, prepend=-1))
    unions = np.zeros((n_rows, bitmaps.shape[1]), np.uint8)
    unions[sorted_rows[group_starts]] = np.bitwise_or.reduceat(bitmaps, group_starts)
    return unions

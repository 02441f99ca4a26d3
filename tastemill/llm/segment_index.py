"""Build an inverted index over the shingle sets of texts, shuffling the full signature set once.

Signatures are shuffled as packed binary, in shards of bounded size. Each shard drops the many
signatures that have no match and annotates the rest with their posting list lengths, which each set
needs to allocate its units.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from tastemill.functions.arrow import to_array
from tastemill.llm import segments
from tastemill.llm.batches import (
    map_texts,
    sizes_to_offsets,
    run_start_mask,
    slice_batches,
)
from tastemill.llm.words import Words, mix_hash64, compute_window_hashes
from tastemill.session import parallelism

_TEXT_BYTES_PER_SHARD = 4 << 20
# A signature is hot if it occurs at least this many times in one batch slice.
_HOT_SIGNATURE_THRESHOLD = 4
# A set's size is stored as the signature of an extra entry. This slot has every flag set, so the
# entry is never filtered out.
_SIZE_SLOT = -1
_PACKED_DTYPES = {"doc_id": np.int64, "signature": np.int64, "slot": np.int32}
_MATCH_COLUMNS = ["slot", "signature", "n_whole", "n_deletions"]


def build_segment_index(
    texts_df: DataFrame, n_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id, size, probes, lists``: the posting lists each set probes and belongs to.

    For any two similar sets, the smaller is in a posting list that the larger probes.
    """
    n_tasks = parallelism(texts_df.sparkSession)
    n_shards = max(4 * n_tasks, n_bytes // _TEXT_BYTES_PER_SHARD)
    partition_fn = partial(
        _partition_entries, n_shards=n_shards, width=width, threshold=threshold
    )
    # An entry's shard depends on its batch slice, so a retried task must see the same row order.
    texts_df = texts_df.sortWithinPartitions("doc_id")
    packed_df = map_texts(
        texts_df,
        partition_fn,
        "shard int, doc_id binary, signature binary, slot binary",
    )
    schema = ", ".join(f"{name} bigint" for name in ["doc_id", *_MATCH_COLUMNS])
    matches_df = (
        packed_df.repartition(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(_filter_matchable_entries, schema)
    )
    by_doc = matches_df.repartition(n_tasks, "doc_id").groupBy("doc_id")
    return by_doc.agg(
        *[collect_list(name).alias(name) for name in _MATCH_COLUMNS]
    ).mapInArrow(
        partial(_select_signature_lists, threshold=threshold),
        "doc_id bigint, size bigint, probes array<bigint>, lists array<bigint>",
    )


def _hash_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes. Fewer than ``width`` words form one shingle."""
    words = Words.of(texts)
    hashes = words.hashes()
    shingles = mix_hash64(compute_window_hashes(hashes, width))
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < width:
            yield mix_hash64(compute_window_hashes(hashes[start:end], width)[:1])
        else:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            yield sorted_shingles[run_start_mask(sorted_shingles)]


def _partition_entries(
    batches: Iterator[pa.RecordBatch], n_shards: int, width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Pack the entries of each batch slice into one row per shard.

    Entries are partitioned by signature. A hot signature is guaranteed to match, so only one of its
    entries goes to that shard to flag it as hot; the rest are partitioned by document to avoid skew.
    """
    hot_signatures = np.empty(0, np.int64)
    for batch in slice_batches(batches):
        parts, lengths = [], []
        for elements in _hash_shingle_sets(batch["text"], width):
            doc_entries = (
                [segments.entries(elements, threshold)] if len(elements) else []
            )
            parts += [*doc_entries, (np.int64([len(elements)]), np.int32([_SIZE_SLOT]))]
            lengths.append(1 + sum(len(slots) for _, slots in doc_entries))
        signatures, slots = map(np.concatenate, zip(*parts))
        doc_ids = np.repeat(to_array(batch["doc_id"]), lengths)

        codes, distinct = pd.factorize(np.concatenate([hot_signatures, signatures]))
        is_new = run_start_mask(np.maximum.accumulate(codes))[len(hot_signatures) :]
        codes = codes[len(hot_signatures) :]
        is_hot = (np.bincount(codes)[codes] >= _HOT_SIGNATURE_THRESHOLD) | (
            codes < len(hot_signatures)
        )
        slots[is_hot] |= segments.CROWDED
        hot_signatures = distinct[np.unique(codes[is_hot])]
        shard_keys = np.where(
            (is_hot & ~is_new) | (slots & segments.EMPTY > 0), doc_ids, signatures
        )
        shards = (mix_hash64(shard_keys) % n_shards).astype(
            np.min_scalar_type(n_shards)
        )

        order = np.argsort(shards, kind="stable")
        starts = np.flatnonzero(run_start_mask(shards[order]))
        packed = [
            _pack(column[order], starts) for column in (doc_ids, signatures, slots)
        ]
        yield pa.record_batch(
            [shards[order[starts]].astype(np.int32), *packed],
            ["shard", *_PACKED_DTYPES],
        )


def _pack(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _filter_matchable_entries(shard: pa.Table) -> pa.Table:
    doc_ids, signatures, slots = (
        np.frombuffer(b"".join(shard[name].to_pylist()), dtype)
        for name, dtype in _PACKED_DTYPES.items()
    )
    is_common = slots & (segments.CROWDED | segments.EMPTY) > 0
    rows = np.flatnonzero(is_common | pd.Index(signatures).duplicated(keep=False))
    rows = rows[np.argsort(signatures[rows])]
    has_match, n_whole, n_deletions = segments.count_signature_matches(
        signatures[rows], slots[rows]
    )
    columns = [
        doc_ids[rows],
        slots[rows].astype(np.int64),
        signatures[rows],
        n_whole,
        n_deletions,
    ]
    return (
        pa.table(columns, ["doc_id", *_MATCH_COLUMNS])
        .filter(has_match)
        .sort_by("doc_id")
    )


def _select_signature_lists(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        slots, signatures, n_whole, n_deletions = (
            to_array(batch[c].flatten()) for c in _MATCH_COLUMNS
        )
        is_entry = slots != _SIZE_SLOT
        sizes = signatures[~is_entry]
        columns = [
            column[is_entry] for column in (signatures, slots, n_whole, n_deletions)
        ]
        offsets = sizes_to_offsets(to_array(batch["slot"].value_lengths()) - 1).tolist()
        selections = [
            (
                segments.choose_posting_lists(
                    size, *[column[start:end] for column in columns], threshold
                )
                if start < end
                else ((), ())
            )
            for size, (start, end) in zip(sizes.tolist(), pairwise(offsets))
        ]
        list_columns = [
            pa.array(values, pa.list_(pa.int64())) for values in zip(*selections)
        ]
        yield pa.record_batch(
            [batch["doc_id"], sizes, *list_columns],
            ["doc_id", "size", "probes", "lists"],
        )

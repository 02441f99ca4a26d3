"""Detect benchmark passages in training text, and remove the passages or their documents.

A word is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. Every ``window``
consecutive words of a benchmark item form a window (an n-gram); a shorter item with at least one
word forms a single window. The window hashes are broadcast, each task scans its documents once with
a sliding window, and every hash match is verified against the window's words.

For a small benchmark the words are broadcast too, which avoids a shuffle. For a larger one only the
hashes are broadcast, as a size-bounded Bloom filter, and the few candidates are verified by a join.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    get,
    lit,
    nvl,
    octet_length,
    regexp_count,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from tastemill.config import require
from tastemill.llm import bloom
from tastemill.llm.batches import (
    annotate_texts,
    expand_runs,
    map_texts,
    sizes_to_offsets,
    row_struct_with_text,
    slice_batches,
)
from tastemill.llm.joins import join_lookup
from tastemill.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    mix_hash64,
    compute_window_hashes,
)
from tastemill.operators.joins import lookup_join
from tastemill.sources.storage import stage

WINDOW = 10
# This much benchmark text produces an index of about 100 MB in each Python worker.
MAX_INDEX_BYTES = 4 << 20
# Bloom filter sizing for larger benchmarks: windows per 64-bit word, and a 64 MB cap.
_WINDOWS_PER_WORD, _MAX_FILTER_WORDS = 2, 1 << 23

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_HITS_SCHEMA = "array<struct<word: int, start: int, end: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its ``text`` and the benchmark's ``item_id, text``.

    - ``n_words`` and ``n_hit``: the word count, and how many words fall in a matched window;
    - ``item_ids``: the sorted, distinct ids of the items with a matched window;
    - ``spans``: each run of matched words as ``{start, end}`` UTF-8 byte offsets into the text.

    ``max_index_bytes`` is the size threshold for broadcasting the benchmark; it does not affect
    the result.

    Null and empty texts have no words in either input, and long texts are scanned in full. An item
    with a null id still matches but is not listed. Duplicate items count once, while duplicate
    documents are preserved. An empty benchmark matches nothing. Other columns pass through,
    including nulls, unless an added column has the same name.
    """
    scanned = _scan(docs, benchmark, window, max_index_bytes)
    added_cols = ["n_words", "n_hit", "item_ids", "spans"]
    return scanned.withColumn(
        "row", row_struct_with_text().dropFields(*added_cols)
    ).select("row.*", *added_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, unchanged."""
    clean = _scan(docs, benchmark, window, MAX_INDEX_BYTES).filter(col("n_hit") == 0)
    return clean.withColumn("row", row_struct_with_text()).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return all rows, with the spans found by ``find_contamination`` removed from ``text``."""
    scanned = _scan(docs, benchmark, window, MAX_INDEX_BYTES)
    starts = array_prepend(col("spans.end"), 0)
    ends = array_append(col("spans.start"), octet_length("text"))

    def extract_clean_segments(encoded: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: encoded.substr(start + 1, end - start).cast("string"),
        )

    segments = flatten(
        transform(array(col("text").cast("binary")), extract_clean_segments)
    )
    clean_text = when(col("n_hit") > 0, array_join(segments, "")).otherwise(col("text"))
    return (
        scanned.withColumn("text", clean_text)
        .withColumn("row", row_struct_with_text())
        .select("row.*")
    )


def _scan(
    docs: DataFrame, benchmark: DataFrame, window: int, max_index_bytes: int
) -> DataFrame:
    """Return ``text`` and the match columns, with the other columns packed into a ``row`` struct."""
    require(window > 0, "a window needs at least one word")
    rows = docs.select(struct("*").withField("text", lit("")).alias("row"), "text")
    items = benchmark.select("item_id", "text").filter("text != ''").distinct()
    can_broadcast = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) <= max_index_bytes
    scanned = (_match_by_broadcast if can_broadcast else _match_by_join)(
        rows, items, window
    )
    scanned = scanned.withColumn("item_ids", sort_array("item_ids"))
    starts = _filter_hits_by_gap(-1, 2)["start"]
    ends = _filter_hits_by_gap(1, 2)["end"]
    spans = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    n_hit = size(_filter_hits_by_gap(1, 1)).cast("bigint")
    return scanned.withColumns({"n_hit": n_hit, "spans": spans})


def _filter_hits_by_gap(offset: int, min_gap: int) -> Column:
    """Keep hits whose array neighbour at ``offset`` is missing or at least ``min_gap`` words away."""

    def has_min_gap(hit: Column, index: Column) -> Column:
        gap = F.abs(get("hits", index + offset)["word"] - hit["word"])
        return gap.isNull() | (gap >= min_gap)

    return F.filter("hits", has_min_gap)


def _match_by_broadcast(rows: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Add ``n_words``, ``item_ids`` and ``hits`` (matched words, in order) via a broadcast index."""
    index = rows.sparkSession.sparkContext.broadcast(
        _build_window_index(items.toArrow(), window)
    )
    added_schema = (
        f"n_words bigint, item_ids array<{items.dtypes[0][1]}>, hits {_HITS_SCHEMA}"
    )
    return annotate_texts(
        rows, added_schema, lambda: _WindowScanner(*index.value), keep_text=True
    )


def _match_by_join(rows: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Add the same columns as ``_match_by_broadcast``, using a Bloom filter and a join.

    Matches depend only on the text, so its digest is the key for joining them back to the rows.
    """
    schema = f"item_id {items.dtypes[0][1]}, length int, key bigint, phrase string"
    windows = stage(map_texts(items, partial(_extract_windows, window=window), schema))
    counts_by_length = dict(windows.groupBy("length").count().collect())
    n_filter_words = min(
        _MAX_FILTER_WORDS,
        1 << (sum(counts_by_length.values()) // _WINDOWS_PER_WORD).bit_length(),
    )
    bloom_broadcast = rows.sparkSession.sparkContext.broadcast(
        bloom.build(windows, n_filter_words)
    )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"], NOT_ALPHANUMERIC)
            predicates = dict.fromkeys(
                counts_by_length, partial(bloom.may_hold, bloom_broadcast.value)
            )
            for length, text_indices, starts in _find_candidate_windows(
                words, predicates
            ):
                yield _build_candidate_batch(
                    batch["text"], words, length, text_indices, starts
                )

    schema = f"digest binary, phrase string, hits {_HITS_SCHEMA}"
    candidates = stage(
        map_texts(rows.select("text"), find_candidates, schema).distinct()
    )
    phrase_counts = stage(candidates.groupBy("phrase").count())
    phrase_items = lookup_join(windows, phrase_counts, "phrase", "inner").groupBy(
        "phrase", "count"
    )
    phrase_items = stage(phrase_items.agg(collect_set("item_id").alias("item_ids")))
    matches = (
        lookup_join(candidates, phrase_items, "phrase", "inner", count="count")
        .groupBy("digest")
        .agg(
            array_distinct(flatten(collect_set("item_ids"))).alias("item_ids"),
            sort_array(flatten(collect_list("hits"))).alias("hits"),
        )
        .withColumn("hits", _filter_hits_by_gap(1, 1))
    )
    rows = rows.withColumn("digest", unhex(sha2(nvl("text", lit("")), 256)))
    joined = join_lookup(
        rows, matches, "digest", "left", expr("8 + size(item_ids) + 4 * size(hits)")
    )
    return joined.select(
        "row",
        "text",
        nvl(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("n_words"),
        *[nvl(name, array()).alias(name) for name in ("item_ids", "hits")],
    )


def _extract_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``item_id, length, key, phrase``, one row per benchmark window."""
    for batch in slice_batches(batches):
        words = Words.of(batch["text"], NOT_ALPHANUMERIC)
        hashes = words.hashes()
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices, offsets = expand_runs(
                np.where(lengths == length, words.counts - length + 1, 0)
            )
            starts = words.bounds[item_indices] + offsets
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(item_indices),
                    "length": np.full(len(item_indices), length, np.int32),
                    "key": mix_hash64(
                        compute_window_hashes(hashes, length)[starts]
                    ).view(np.int64),
                    "phrase": words.phrases(starts, np.full(len(item_indices), length)),
                }
            )


def _build_window_index(
    items: pa.Table, window: int
) -> tuple[dict[int, np.ndarray], dict[str, list]]:
    """Return the hash keys by window length and the item ids by window phrase."""
    keys, item_ids_by_phrase = defaultdict(list), {}
    for batch in filter(len, _extract_windows(items.to_batches(), window)):
        keys[batch["length"][0].as_py()].append(batch["key"].to_numpy().view(np.uint64))
        for phrase, item_id in zip(
            batch["phrase"].to_pylist(), batch["item_id"].to_pylist()
        ):
            item_ids_by_phrase.setdefault(phrase, []).append(item_id)
    return {
        length: np.unique(np.concatenate(parts)) for length, parts in keys.items()
    }, item_ids_by_phrase


def _find_candidate_windows(
    words: Words, predicates: dict[int, Callable[[np.ndarray], np.ndarray]]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length with the text and first-word indices of windows passing its key predicate."""
    hashes = words.hashes()
    for length, predicate in predicates.items():
        starts = np.flatnonzero(
            predicate(mix_hash64(compute_window_hashes(hashes, length)))
        )
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        in_bounds = starts + length <= words.bounds[text_indices + 1]
        yield length, text_indices[in_bounds], starts[in_bounds]


def _build_candidate_batch(
    texts: pa.Array,
    words: Words,
    length: int,
    text_indices: np.ndarray,
    starts: np.ndarray,
) -> pa.RecordBatch:
    unique_indices, inverse = np.unique(text_indices, return_inverse=True)
    digests = [
        hashlib.sha256(text.as_buffer()).digest() for text in texts.take(unique_indices)
    ]
    lengths = np.full(len(starts), length)
    word_indices = starts[:, None] + np.arange(length)
    return pa.record_batch(
        {
            "digest": pa.array(digests, pa.binary()).take(inverse),
            "phrase": words.phrases(starts, lengths),
            "hits": pa.ListArray.from_arrays(
                sizes_to_offsets(lengths), _to_hit_structs(words, word_indices.ravel())
            ),
        }
    )


def _to_hit_structs(words: Words, word_indices: np.ndarray) -> pa.StructArray:
    """Return each selected word's position and byte offsets, relative to its own text."""
    text_indices = np.searchsorted(words.bounds, word_indices, "right") - 1
    byte_offsets = (
        np.stack([words.starts[word_indices], words.ends[word_indices]])
        - words.origins[text_indices]
    )
    fields = np.int32([word_indices - words.bounds[text_indices], *byte_offsets])
    return pa.StructArray.from_arrays(list(fields), ["word", "start", "end"])


class _WindowScanner:
    """Matches batches of texts against the in-memory window index of a small benchmark."""

    def __init__(
        self, keys: dict[int, np.ndarray], item_ids_by_phrase: dict[str, list]
    ):
        self._tests = {
            length: partial(_is_in_index, pd.Index(hashes))
            for length, hashes in keys.items()
        }
        self._owners = item_ids_by_phrase

    def __call__(self, texts: pa.Array) -> list:
        words = Words.of(texts, NOT_ALPHANUMERIC)
        is_hit = np.zeros(len(words.starts), bool)
        matched_phrases = [set() for _ in range(len(texts))]
        for length, text_indices, starts in _find_candidate_windows(words, self._tests):
            candidates = words.phrases(starts, np.full(len(starts), length)).to_pylist()
            for text_index, start, phrase in zip(
                text_indices.tolist(), starts.tolist(), candidates
            ):
                if phrase in self._owners:
                    is_hit[start : start + length] = True
                    matched_phrases[text_index].add(phrase)
        item_ids = [
            list(set().union(*map(self._owners.get, phrases)) - {None})
            for phrases in matched_phrases
        ]
        hit_indices = np.flatnonzero(is_hit)
        hits = pa.ListArray.from_arrays(
            np.searchsorted(hit_indices, words.bounds),
            _to_hit_structs(words, hit_indices),
        )
        return [words.counts, item_ids, hits]


def _is_in_index(known: pd.Index, keys: np.ndarray) -> np.ndarray:
    return known.get_indexer(keys) >= 0

"""Exact counts of all frequent phrases, using a weighted de Bruijn graph of words per language.

Text is split into pieces at punctuation and line breaks. An edge is a phrase of ``order`` words,
weighted by its occurrence count. It connects the node of its first ``order - 1`` words to the node
of its last ``order - 1`` words. Apart from the edges, only the suffix of each piece is counted.
Every occurrence of a node either continues along an edge or ends a piece, so

    count(node) = weight of its outgoing edges + number of pieces that end with it.

The nodes are in turn the edges of the next lower-order graph, so all shorter phrases are counted
without rescanning the text. Frequent edges are compacted into unary paths.

A rare bigram cannot be part of a frequent phrase, so a frequency filter first splits the pieces at
rare bigrams. This prunes most of the text from the graph without changing any frequent count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    get,
    lit,
    nvl,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from tastemill.config import require
from tastemill.functions.arrow import to_array
from tastemill.llm.batches import expand_runs, map_texts, run_lengths, slice_batches
from tastemill.llm.sieve import BITMAP_WORDS, FrequentHashFilter
from tastemill.llm.words import Words, mix_hash64, compute_window_hashes
from tastemill.sources.storage import short_lived_shuffles, stage

UNKNOWN_LANGUAGE = "und"

# Delimiter bytes that end a piece, and those that only end a word.
_BREAKS, _SPACES = b".,;:!?\n\v\f\r", b" \t"
_IS_BREAK = bytes(code in _BREAKS for code in range(256))


@dataclass(frozen=True)
class WordGraph:
    """The frequent subgraph of a corpus's word graph. Phrases are words joined by single spaces.

    - ``paths``: ``lang, words, count``. Each inner node of a path is entered and exited only via
      that path, so all of its edges and the path as a whole have the same count.
    - ``nodes``: ``lang, phrase, count`` for phrases shorter than an edge, down to single words.
    - ``totals``: ``lang, n``, the total word count, including rare words.
    """

    order: int
    paths: DataFrame
    nodes: DataFrame
    totals: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        order: int,
        min_count: int,
        bitmap_words: int = BITMAP_WORDS,
    ) -> WordGraph:
        """Build the graph from ``lang, text`` rows.

        ``bitmap_words`` sizes the frequency filter and does not affect the result.
        """
        require(
            order >= 2 and min_count >= 1,
            "an edge needs two words, and a count of at least 1",
        )
        texts = docs.select(nvl("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
        texts = texts.withColumn("salt", xxhash64("lang"))
        with short_lived_shuffles(docs.sparkSession):
            counts = _count_edges_and_ends(texts, order, min_count, bitmap_words)
            edges, *levels = [
                df.filter(col("count") >= min_count)
                for df in _iter_phrase_counts(counts, order)
            ]
        totals = counts.filter("size = 0").selectExpr("lang", "count AS n")
        nodes = stage(reduce(DataFrame.union, levels).hint("rebalance"))
        return cls(
            order,
            _compact_unary_paths(edges, levels[0], order),
            nodes,
            stage(totals.hint("rebalance")),
        )

    def phrase_counts(self) -> DataFrame:
        """Return ``lang, phrase, count`` for every frequent phrase of up to ``order`` words."""
        starts = sequence(lit(0), F.size("words") - self.order)

        def get_edge(start: Column) -> Column:
            return concat_ws(
                " ", *[get("words", start + offset) for offset in range(self.order)]
            )

        edges = self.paths.select("lang", explode(transform(starts, get_edge)), "count")
        return self.nodes.union(edges)


def _count_edges_and_ends(
    texts: DataFrame, order: int, min_count: int, bitmap_words: int
) -> DataFrame:
    hash_filter = FrequentHashFilter.fit(
        texts, lambda batch: _TokenizedPieces.of(batch).keys(), min_count, bitmap_words
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield from _extract_edges_and_ends(batch, hash_filter, order)

    counts = map_texts(
        texts, count_partition, "lang string, size int, phrase string, count bigint"
    )
    counts = stage(_sum_phrase_counts(counts, "size").sortWithinPartitions("size"))
    hash_filter.bitmap.unpersist()
    return counts


def _iter_phrase_counts(counts: DataFrame, order: int) -> Iterator[DataFrame]:
    """Yield ``lang, phrase, count`` for the edges, then for each shorter phrase length in turn."""
    level = counts.filter(col("size") == order).drop("size")
    yield level
    for size in range(order - 1, 0, -1):
        outgoing = level.withColumn("phrase", substring_index("phrase", " ", size))
        suffixes = counts.filter(col("size").between(size, order - 1)).drop("size")
        suffixes = suffixes.withColumn("phrase", substring_index("phrase", " ", -size))
        level = stage(_sum_phrase_counts(outgoing.union(suffixes)))
        yield level


def _sum_phrase_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy("lang", *keys, "phrase").agg(F.sum("count").alias("count"))


def _compact_unary_paths(edges: DataFrame, nodes: DataFrame, order: int) -> DataFrame:
    """Merge edges that meet at unary nodes into paths, using pointer jumping.

    An edge carries a node's entire flow if their counts are equal, which holds for at most one
    incoming and one outgoing edge, so the join keys are unique. A path is never longer than a piece
    and never forms a cycle.
    """
    edges = stage(edges.hint("rebalance"))
    incoming = edges.withColumn("node", substring_index("phrase", " ", 1 - order))
    outgoing = edges.withColumn("node", substring_index("phrase", " ", order - 1))
    join_keys = ["lang", "node", "count"]
    predecessors = incoming.join(nodes.toDF(*join_keys), join_keys).withColumnRenamed(
        "phrase", "before"
    )
    pointers = outgoing.join(predecessors, join_keys, "left").selectExpr(
        *edges.columns,
        "nvl(before, phrase) AS anchor",
        "int(before IS NOT NULL) AS distance",
        "before IS NULL AS is_placed",
    )
    while not (pointers := stage(pointers)).filter("NOT is_placed").isEmpty():
        next_hop = struct("anchor", "distance", "is_placed").alias("beyond")
        anchors = pointers.select("lang", col("phrase").alias("anchor"), next_hop)
        advanced = pointers.filter("NOT is_placed").join(anchors, ["lang", "anchor"])
        advanced = advanced.selectExpr(
            *edges.columns,
            "beyond.anchor",
            "distance + beyond.distance",
            "beyond.is_placed",
        )
        pointers = pointers.filter("is_placed").union(advanced)
    new_words = expr(
        "if(distance = 0, phrase, substring_index(phrase, ' ', -1)) AS words"
    )
    steps = sort_array(collect_list(struct("distance", new_words)))
    words = split(array_join(steps["words"], " "), " ").alias("words")
    paths = pointers.groupBy("lang", "anchor", "count").agg(words)
    return stage(paths.select("lang", "words", "count"))


class _TokenizedPieces(NamedTuple):
    """A batch's words, each with its row index, its hash and the hash of the bigram it ends."""

    words: Words
    rows: np.ndarray
    begins_piece: np.ndarray
    word_keys: np.ndarray
    pair_keys: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _TokenizedPieces:
        words = Words.of(batch["text"], _BREAKS + _SPACES)
        breaks = np.flatnonzero(np.frombuffer(words.buffer.translate(_IS_BREAK), bool))
        begins_piece = np.zeros(len(words.starts) + 1, bool)
        begins_piece[np.searchsorted(words.starts, breaks)] = begins_piece[
            words.bounds
        ] = True
        rows = np.repeat(np.arange(len(batch)), words.counts)
        word_keys = words.hashes() + to_array(batch["salt"]).view(np.uint64)[rows]
        pair_keys = np.roll(mix_hash64(compute_window_hashes(word_keys, 2)), 1)
        return cls(words, rows, begins_piece[:-1], word_keys, pair_keys)

    def keys(self) -> np.ndarray:
        return np.concatenate([self.word_keys, self.pair_keys[~self.begins_piece]])


def _extract_edges_and_ends(
    batch: pa.RecordBatch, hash_filter: FrequentHashFilter, order: int
) -> Iterator[pa.RecordBatch]:
    """Count a batch's edges and piece suffixes. Word totals are emitted as phrases of size 0."""
    pieces = _TokenizedPieces.of(batch)
    is_start = pieces.begins_piece | ~hash_filter.passes(pieces.pair_keys)
    piece_starts = np.flatnonzero(is_start)
    lengths = run_lengths(is_start)
    is_candidate = (lengths > 1) | hash_filter.passes(pieces.word_keys[piece_starts])
    piece_starts = piece_starts[is_candidate]
    lengths = lengths[is_candidate]
    suffix_sizes = np.minimum(lengths, order - 1)
    piece_ids, offsets = expand_runs(lengths - suffix_sizes)
    starts = np.concatenate(
        [piece_starts[piece_ids] + offsets, piece_starts + lengths - suffix_sizes]
    )
    sizes = np.concatenate([np.full(len(piece_ids), order), suffix_sizes])
    phrases = pieces.words.phrases(starts, sizes)
    columns = {
        "lang": pa.concat_arrays(
            [batch["lang"].take(pieces.rows[starts]), batch["lang"]]
        ),
        "size": np.pad(sizes, (0, len(batch))).astype(np.int32),
        "phrase": pa.concat_arrays([phrases, pa.repeat("", len(batch))]),
        "count": np.append(np.ones(len(sizes), np.int64), pieces.words.counts),
    }
    groups = pa.table(columns).group_by(["lang", "size", "phrase"], use_threads=False)
    yield from groups.aggregate([("count", "sum")]).rename_columns(
        list(columns)
    ).to_batches()

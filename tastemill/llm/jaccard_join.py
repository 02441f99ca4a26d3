"""Exact Jaccard similarity self-join of documents on their word shingles.

Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set is its distinct
n-grams of ``width`` words. A shorter document yields one shingle, and a document with no words
yields an empty set that matches nothing.

1. Identical texts are deduplicated, keeping the lowest id.
2. Pigeonhole signatures (``segment_index``) select the few posting lists each set must probe.
3. Sets that probe the same lists are grouped. Each group and the members of its lists are split
   into tiles of bounded size, and one task verifies a pair of tiles (a cell) against the actual
   words. Candidate pairs are only materialized inside that task.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
    xxhash64,
)

from tastemill.config import require
from tastemill.functions.arrow import to_array
from tastemill.llm.batches import expand_runs, sizes_to_offsets, run_start_mask
from tastemill.llm.components import connected_components
from tastemill.llm.joins import (
    get_broadcast_limit,
    filter_documents,
    is_frequent,
    deduplicate_by_id,
)
from tastemill.llm.segment_index import build_segment_index
from tastemill.llm.words import Words
from tastemill.operators.joins import lookup_join
from tastemill.session import parallelism
from tastemill.sources.storage import stage

TILE_SHINGLES = 200_000
_VALUES_PER_DIGEST = 5
_CELL_KEYS = ["group", "probing_tile", "listed_tile"]


class JaccardJoin:
    """Self-join of ``doc_id, text`` rows on a Jaccard similarity of at least ``threshold``.

    Null or blank texts have an empty shingle set and match nothing. Long texts are not truncated.
    Rows with a null ``doc_id`` cannot be referenced in a pair and are dropped; for duplicate ids,
    the first row ordered by text is used. Other columns are ignored regardless of their names, and
    empty input gives empty results. ``tile_shingles`` bounds per-task memory and does not affect
    the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        width: int = 5,
        tile_shingles: int = TILE_SHINGLES,
    ):
        require(
            0 < threshold <= 1 and width > 0,
            "the threshold or the width is out of range",
        )
        self._threshold = Fraction(str(threshold))
        self._width = width
        self._tile = tile_shingles
        self._docs = deduplicate_by_id(docs)
        texts = self._docs.select(col("doc_id").cast("bigint"), "text").fillna(
            "", "text"
        )
        n_bytes = octet_length("text").alias("bytes")
        self._digests = stage(texts.select("doc_id", _digest(), n_bytes))
        min_aggs = [F.min(name).alias(name) for name in ("doc_id", "bytes")]
        self._classes = stage(
            self._digests.groupBy("digest").agg(*min_aggs, count("*").alias("n"))
        )
        total_bytes = self._classes.agg(F.sum("bytes")).first()[0] or 0
        sets = build_segment_index(
            self._without_common_copies(texts), total_bytes, width, self._threshold
        )
        self._sets = stage(sets.join(self._classes, "doc_id", "left_semi"))

        self._probes = self._sets.select(
            "doc_id", "size", explode("probes").alias("list")
        )
        postings = self._sets.select("doc_id", "size", explode("lists").alias("list"))
        probe_counts = stage(self._probes.groupBy("list").count())
        self._postings = stage(lookup_join(postings, probe_counts, "list", "left_semi"))
        # Near-duplicates probe posting lists with the same minimum id, so use it as the group key.
        list_heads = self._postings.groupBy("list").agg(F.min("doc_id").alias("head"))
        list_heads = stage(list_heads.join(probe_counts, "list"))
        probers = lookup_join(self._probes, list_heads, "list", "inner", count="count")
        probers = probers.groupBy("doc_id", "size").agg(F.min("head").alias("group"))
        self._probers = stage(probers).withColumn("settled", lit(False))
        candidate_ids = (
            self._probers.select("doc_id")
            .union(self._postings.select("doc_id"))
            .distinct()
        )
        self._candidates = stage(filter_documents(texts, candidate_ids)).join(
            self._sets, "doc_id"
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct texts as ``doc_id < other_id`` with ``jaccard``.

        Each text is represented by its lowest id, which is the ``text_id`` in ``components``.
        """
        links = self._verify(self._groups(self._probers).cells(), every_link=True)
        return links.drop("root").distinct()

    def link_counts(self) -> DataFrame:
        """Count each document's similar documents as ``n_links``, including exact duplicates.

        Like ``pairs``, this verifies every pair, which is quadratic in the size of a
        near-duplicate cluster.
        """
        pairs = stage(self.pairs().drop("jaccard"))
        neighbors = pairs.union(pairs.select("other_id", "doc_id"))
        neighbors = lookup_join(
            neighbors, self._classes.selectExpr("doc_id AS other_id", "n"), "other_id"
        )
        neighbor_counts = neighbors.groupBy("doc_id").agg(F.sum("n").alias("near"))
        unique_texts = self._classes.join(self._sets, "doc_id").join(
            neighbor_counts, "doc_id", "left"
        )
        n_links = "if(size > 0, n - 1 + nvl(near, 0), 0) AS n_links"
        unique_texts = stage(unique_texts.selectExpr("digest", "n", n_links))
        return lookup_join(self._digests, unique_texts, "digest", count="n").select(
            "doc_id", "n_links"
        )

    def components(self) -> DataFrame:
        """Return each document's ``n_shingles``, ``component_id`` and ``text_id``.

        ``component_id`` is the lowest id in the connected component, and ``text_id`` is the lowest
        id with identical text.

        Pairs within a known component are never verified. Each group is first compared with one
        tile of its candidates, which connects a large near-duplicate cluster in linear time. Only
        sets that are still disconnected are then compared with all their candidates.
        """
        groups = self._groups(self._probers)
        roots = connected_components(
            _to_root_edges(self._verify(groups.cells(first_tile_only=True)))
        )
        pending_groups = groups.beyond_first_tile()
        if not pending_groups.isEmpty():
            probers = self._regroup(
                lookup_join(self._probers, pending_groups, "group", "left_semi"), roots
            )
            links = self._verify(self._groups(probers, roots).cells(), roots)
            roots = connected_components(roots.union(_to_root_edges(links)))
        sets = _with_component_roots(self._sets.select("doc_id", "size"), roots).join(
            self._classes, "doc_id"
        )
        unique_texts = stage(sets.withColumnRenamed("doc_id", "text_id"))
        return lookup_join(self._digests, unique_texts, "digest", count="n").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(size > 0, root, doc_id) AS component_id",
            "text_id",
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping the original row with the lowest id in each component."""
        return filter_documents(
            self._docs, self.components().filter("doc_id = component_id")
        )

    def _without_common_copies(self, texts: DataFrame) -> DataFrame:
        """Drop exact duplicates of the most frequent texts, for as many as fit in a broadcast.

        Indexing the few remaining duplicates is cheaper than shuffling all texts to drop them.
        """
        max_texts = get_broadcast_limit(texts.sparkSession) // _VALUES_PER_DIGEST
        frequent_texts = self._classes.filter(
            is_frequent(self._classes, "n", max_texts)
        )
        first_ids = broadcast(frequent_texts.selectExpr("digest", "doc_id AS first_id"))
        joined = texts.select("*", _digest()).join(first_ids, "digest", "left")
        return joined.filter("doc_id = nvl(first_id, doc_id)").select(texts.columns)

    def _regroup(self, probers: DataFrame, roots: DataFrame) -> DataFrame:
        """Give each component larger than a tile a ``settled`` group, which skips internal pairs."""
        probers = stage(_with_component_roots(probers, roots))
        component_sizes = probers.groupBy("root").agg(F.sum("size").alias("total"))
        large_components = stage(component_sizes.filter(col("total") > self._tile))
        is_settled = isnotnull("total")
        group = (
            when(is_settled, xxhash64("root")).otherwise(col("group")).alias("group")
        )
        regrouped = lookup_join(probers, large_components, "root", count="total")
        return stage(
            regrouped.select("doc_id", "size", group, is_settled.alias("settled"))
        )

    def _groups(
        self, probers: DataFrame, roots: DataFrame | None = None
    ) -> _TiledGroups:
        """Tile the probers and their candidates, excluding a settled group's own component."""
        probed_lists = (
            self._probes.join(probers, "doc_id")
            .select("list", "group", "settled")
            .distinct()
        )
        candidates = (
            lookup_join(self._postings, stage(probed_lists), "list", "inner")
            .drop("list")
            .distinct()
        )
        candidates = _with_component_roots(candidates, roots).filter(
            "NOT (settled AND xxhash64(root) = group)"
        )
        return _TiledGroups(probers, candidates, self._tile)

    def _verify(
        self, cells: DataFrame, roots: DataFrame | None = None, every_link: bool = False
    ) -> DataFrame:
        cell_docs = _with_component_roots(cells, roots).join(self._candidates, "doc_id")
        by_cell = cell_docs.repartition(
            parallelism(cell_docs.sparkSession), *_CELL_KEYS
        ).groupBy(_CELL_KEYS)
        threshold, width = self._threshold, self._width
        return by_cell.applyInArrow(
            lambda cell: _verify_cell(cell, threshold, width, every_link),
            "doc_id bigint, other_id bigint, jaccard double, root bigint",
        )


class _TiledGroups:
    """Groups of probing sets and their candidates, with each side hash-partitioned into tiles."""

    def __init__(self, probers: DataFrame, candidates: DataFrame, tile_shingles: int):
        columns = ["group", "doc_id", "size"]
        probers = probers.selectExpr(*columns, "true AS is_prober")
        self._members = stage(probers.union(candidates.selectExpr(*columns, "false")))
        tile_counts = self._members.groupBy("group").agg(
            expr(f"ceil(sum(if(is_prober, size, 0)) / {tile_shingles}) AS n_probing"),
            expr(f"ceil(sum(if(is_prober, 0, size)) / {tile_shingles}) AS n_listed"),
            count("*").alias("n"),
        )
        self._tiles = stage(tile_counts.filter("n_listed > 0"))

    def beyond_first_tile(self) -> DataFrame:
        """Return the groups whose candidates span more than one tile."""
        return self._tiles.filter("n_listed > 1").select("group")

    def cells(self, first_tile_only: bool = False) -> DataFrame:
        """Return one row per set and tile pair that it is in, as a prober, a candidate or both."""
        last_tile = "0" if first_tile_only else "n_listed - 1"
        assignments = lookup_join(
            self._members, self._tiles, "group", "inner", count="n"
        ).selectExpr(
            "*",
            "pmod(xxhash64(doc_id), if(is_prober, n_probing, n_listed)) AS own",
            f"explode(sequence(0, if(is_prober, {last_tile}, n_probing - 1))) AS other",
        )
        by_cell = assignments.filter(f"is_prober OR own <= {last_tile}").groupBy(
            "doc_id",
            "group",
            expr("if(is_prober, own, other) AS probing_tile"),
            expr("if(is_prober, other, own) AS listed_tile"),
        )
        side_flags = expr("any(is_prober) AS is_prober"), expr(
            "any(NOT is_prober) AS is_listed"
        )
        return by_cell.agg(*side_flags)


def _digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _with_component_roots(df: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return df.withColumn("root", col("doc_id"))
    df = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return df.withColumn("root", coalesce("root", "doc_id"))


def _to_root_edges(links: DataFrame) -> DataFrame:
    return links.select(explode(array("doc_id", "other_id")).alias("node"), "root")


def _verify_cell(
    cell: pa.Table, threshold: Fraction, width: int, every_link: bool
) -> pa.Table:
    """Return the similar pairs between a cell's probers and its candidates.

    Unless ``every_link`` is set, return only enough pairs to form the same connected components.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sets, n_shingles = _encode_shingle_sets(cell["text"], width)
    sizes = np.array([len(shingles) for shingles in sets])
    roots = to_array(cell["root"]).copy()
    posting_rows = to_array(pc.list_parent_indices(cell["lists"]))
    list_keys = to_array(pc.list_flatten(cell["lists"]))
    order = np.flatnonzero(to_array(cell["is_listed"])[posting_rows])
    order = order[np.argsort(list_keys[order])]
    list_keys = list_keys[order]
    posting_rows = posting_rows[order]

    # A shingle that occurs only once in the cell cannot be in any intersection. After dropping
    # those, a set's remaining size bounds its overlap, and therefore the combined size of any
    # matching pair that includes it.
    is_repeated = np.bincount(np.concatenate(sets)) > 1
    sets = [shingles[is_repeated[shingles]] for shingles in sets]
    n_repeated = np.array([len(shingles) for shingles in sets])
    max_pair_sizes = n_repeated * (denominator + numerator) // numerator

    links, probe_mask = [], np.zeros(n_shingles, bool)
    for row in np.flatnonzero(to_array(cell["is_prober"])):
        is_candidate = sizes + sizes[row] <= np.minimum(
            max_pair_sizes, max_pair_sizes[row]
        )
        is_candidate &= (sizes <= sizes[row]) & (roots != roots[row])
        if not is_candidate.any():
            continue
        probes = to_array(cell["probes"][row].values)
        starts = np.searchsorted(list_keys, probes)
        ends = np.searchsorted(list_keys, probes, "right")
        probe_idx, offsets = expand_runs(ends - starts)
        is_candidate &= (
            np.bincount(posting_rows[starts[probe_idx] + offsets], minlength=len(sets))
            > 0
        )
        candidates = np.flatnonzero(is_candidate)
        if not len(candidates):
            continue
        probe_mask[sets[row]] = True
        is_shared = probe_mask[
            np.concatenate([sets[candidate] for candidate in candidates.tolist()])
        ]
        probe_mask[sets[row]] = False
        intersection = np.add.reduceat(
            is_shared, sizes_to_offsets(n_repeated[candidates])[:-1]
        )
        union = sizes[row] + sizes[candidates] - intersection
        matches = np.flatnonzero(intersection * denominator >= union * numerator)
        if len(matches) and not every_link:
            matched_roots, first_idx = np.unique(
                roots[candidates[matches]], return_index=True
            )
            matches = matches[first_idx]
            roots[np.isin(roots, [*matched_roots, roots[row]])] = min(
                matched_roots[0], roots[row]
            )
        links += [(row, candidates[i], intersection[i], union[i]) for i in matches]

    left, right, intersection, union = np.array(links, np.int64).reshape(-1, 4).T
    ends = np.sort(to_array(cell["doc_id"])[[left, right]], axis=0)
    return pa.table(
        [*ends, intersection / union, roots[left]],
        ["doc_id", "other_id", "jaccard", "root"],
    )


def _encode_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[list[np.ndarray], int]:
    """Return each text's shingle set as collision-free integer ids, and the dictionary size."""
    words = Words.of(texts)
    word_ids = to_array(words.spellings().dictionary_encode().indices)
    padded = np.insert(word_ids, np.repeat(words.bounds[1:], width - 1), -1)
    windows = np.ascontiguousarray(
        np.lib.stride_tricks.sliding_window_view(padded, width)
    )
    shingle_type = pa.binary(width * windows.itemsize)
    shingles = pa.Array.from_buffers(
        shingle_type, len(windows), [None, pa.py_buffer(windows.ravel())]
    )
    encoded = shingles.dictionary_encode()
    shingle_ids, sets = to_array(encoded.indices), []
    for start, end in pairwise(sizes_to_offsets(words.counts + width - 1).tolist()):
        sorted_ids = np.sort(shingle_ids[start : max(start + 1, end - 2 * (width - 1))])
        sets.append(sorted_ids[run_start_mask(sorted_ids)])
    return sets, len(encoded.dictionary)

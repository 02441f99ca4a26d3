"""Top-k search of targets per query, used for recommendation and nearest-neighbour search.

Queries are ``query_id, vec`` and targets are ``target_id, vec``. Matches are ``query_id, rank,
target_id, score``, ranked by descending score and then by target id. Pairwise scores exist only in
task memory; at most k are emitted per query and block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bround, coalesce, col, collect_set, concat

from tastemill.functions.arrow import find_list_matches, to_array, to_matrix
from tastemill.functions.heads import DotHead, Head
from tastemill.operators.blocks import Blocks
from tastemill.operators.joins import lookup_join
from tastemill.operators.ordering import top_k
from tastemill.session import parallelism

MATCH_SCHEMA = "query_id bigint, rank int, target_id bigint, score double"

_SCORES_PER_TILE = 1 << 19
_PAIRS_PER_PASS = 2048
_CANDIDATES_PER_PASS = 1 << 18
# A row's k-th best score is estimated from the maxima of groups of scores. These set the maximum
# group size and the minimum number of groups (8 * k, if the row is wide enough).
_SCORES_PER_MAXIMUM, _MAXIMA_PER_MATCH = 16, 8


@dataclass(frozen=True)
class TopKMatcher:
    """Finds the top ``k`` targets per query, as scored by ``head``.

    ``skip_self`` excludes the target with the same id as the query. With ``decimals``, scores that
    are equal after rounding count as tied. With ``shortlist``, both sides also need a ``tower``
    vector: each block retrieves that many candidates by tower dot product, and ``head`` reranks
    only those.
    """

    k: int
    head: Head = field(default_factory=DotHead)
    skip_self: bool = False
    decimals: int | None = None
    shortlist: int | None = None

    def exact(
        self,
        queries: DataFrame,
        targets: DataFrame,
        exclusions: DataFrame | None = None,
    ) -> DataFrame:
        """Return the exact top k, omitting the ``query_id, target_id`` pairs in ``exclusions``."""
        return self.in_all(queries, Blocks.by_hash(targets, "target_id"), exclusions)

    def in_all(
        self, queries: DataFrame, blocks: Blocks, exclusions: DataFrame | None
    ) -> DataFrame:
        """Return the top-k matches across all blocks."""
        expected_rows = [queries.count()] * blocks.count if blocks.count > 1 else None
        return self.in_blocks(
            blocks.address_all(queries), blocks, exclusions, expected_rows
        )

    def in_blocks(
        self,
        queries: DataFrame,
        blocks: Blocks,
        exclusions: DataFrame | None,
        expected_rows: Sequence[int] | None = None,
    ) -> DataFrame:
        """Return the top-k matches within the blocks that each query is routed to.

        If queries have a ``probes`` array, only targets whose ``cell`` is in it are searched. If
        they have a ``floor`` column, matches that score below it may be omitted.
        """
        keys = ["query_id", "block"]
        queries = queries.repartition(parallelism(queries.sparkSession), *keys)
        self_ids = (
            array("query_id") if self.skip_self else array().cast("array<bigint>")
        )
        if exclusions is None:
            queries = queries.withColumn("hidden", self_ids)
        else:
            # Collect exclusions per block, so the size of each set is bounded by the block size.
            with_block = lookup_join(
                exclusions,
                blocks.table.select("target_id", "block"),
                "target_id",
                "inner",
            )
            exclusion_sets = with_block.groupBy(keys).agg(
                collect_set("target_id").alias("hidden")
            )
            queries = queries.join(exclusion_sets, keys, "left")
            queries = queries.withColumn(
                "hidden", coalesce(concat("hidden", self_ids), self_ids)
            )
        kernel = _BlockSearch(self.k, self.head, self.decimals, self.shortlist)
        matches = blocks.apply(queries, "query_id", kernel, MATCH_SCHEMA, expected_rows)
        if blocks.count == 1:
            return matches
        score = (
            col("score") if self.decimals is None else bround("score", self.decimals)
        )
        return top_k(matches, ["query_id"], [score.desc(), "target_id"], self.k)


@dataclass(frozen=True)
class _BlockSearch:
    """Arrow kernel that ranks the top-k matches for a task's queries within one block."""

    k: int
    head: Head
    decimals: int | None
    shortlist: int | None = None

    def __call__(
        self, block: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sort_cols = [
            name for name in ("cell", "target_id") if name in block.column_names
        ]
        block = block.sort_by([(name, "ascending") for name in sort_cols])
        target_ids = to_array(block["target_id"])
        right = self.head.right(to_matrix(block["vec"]))
        if self.shortlist:
            retriever = _BlockSearch(self.shortlist, DotHead(), None)
            target_towers = to_matrix(block["tower"])
        for batch in _pieces(
            batches, max(1, _CANDIDATES_PER_PASS // (self.shortlist or self.k))
        ):
            left = self.head.left(to_matrix(batch["vec"]))
            if self.shortlist:
                towers = to_matrix(batch["tower"]), target_towers
                pairs = retriever._rank(
                    *towers, *retriever._contenders(*towers, batch, block), target_ids
                )
            else:
                pairs = self._contenders(left, right, batch, block)
            rows, columns, ranks, scores = self._rank(
                left, right, *pairs[:2], target_ids
            )
            arrays = [
                batch["query_id"].take(rows),
                np.int32(ranks),
                target_ids[columns],
                scores,
            ]
            yield pa.record_batch(arrays, ["query_id", "rank", "target_id", "score"])

    def _contenders(
        self,
        left: np.ndarray,
        right: np.ndarray,
        batch: pa.RecordBatch,
        block: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of candidate pairs that include each query's top k.

        Each tile can raise a query's score threshold, which prunes further candidates.
        """
        excluded = _ExcludedPairs(
            *find_list_matches(batch["hidden"], block["target_id"]), len(block)
        )
        thresholds = np.full(len(batch), -np.inf)
        if "floor" in batch.column_names:
            thresholds[:] = to_array(batch["floor"].fill_null(-np.inf))
        candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for rows, columns in _tiles(batch, block):
            scores = self._comparable(self.head.grid(left[rows], right[columns]))
            scores[excluded.within(rows, columns)] = -np.inf
            tile_rows, tile_cols, thresholds[rows] = select_top_k_per_row(
                scores, self.k, thresholds[rows]
            )
            candidates.append(
                (
                    rows[tile_rows],
                    columns.start + tile_cols,
                    scores[tile_rows, tile_cols],
                )
            )
        rows, columns, scores = map(np.concatenate, zip(*candidates))
        meets_threshold = scores >= _subtract_tolerance(thresholds)[rows]
        return rows[meets_threshold], columns[meets_threshold]

    def _rank(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        target_ids: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the top-k pairs with ranks and scores, rescored to be independent of tiling."""
        scores = np.empty(len(rows))
        for start in range(0, len(rows), _PAIRS_PER_PASS):
            chunk = slice(start, start + _PAIRS_PER_PASS)
            scores[chunk] = self.head.pairs(left[rows[chunk]], right[columns[chunk]])
        order = np.lexsort((target_ids[columns], -self._comparable(scores), rows))
        ranks = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) + 1
        top_idx = order[ranks <= self.k]
        return rows[top_idx], columns[top_idx], ranks[ranks <= self.k], scores[top_idx]

    def _comparable(self, scores: np.ndarray) -> np.ndarray:
        return scores if self.decimals is None else scores.round(self.decimals)


class _ExcludedPairs:
    """The excluded (row, column) positions of one batch, indexed for lookup by tile."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, width: int):
        self._width = width
        self._positions = np.sort(rows * width + columns)

    def within(self, rows: np.ndarray, columns: slice) -> tuple[np.ndarray, np.ndarray]:
        starts = np.searchsorted(self._positions, rows * self._width + columns.start)
        counts = (
            np.searchsorted(self._positions, rows * self._width + columns.stop) - starts
        )
        indices = np.arange(counts.sum()) + np.repeat(
            starts - counts.cumsum() + counts, counts
        )
        tile_rows = np.repeat(np.arange(len(rows)), counts)
        return tile_rows, self._positions[indices] % self._width - columns.start


def _pieces(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def _tiles(
    queries: pa.RecordBatch, block: pa.Table
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield the query rows and target columns to score together, in tiles of bounded size."""
    regions = [(np.arange(len(queries)), slice(0, len(block)))]
    if "probes" in queries.column_names:
        cells, starts = np.unique(to_array(block["cell"]), return_index=True)
        rows, cell_idx = find_list_matches(queries["probes"], pa.array(cells))
        order = np.argsort(cell_idx, kind="stable")
        rows_by_cell = np.split(
            rows[order], np.searchsorted(cell_idx[order], range(1, len(cells)))
        )
        regions = zip(rows_by_cell, map(slice, starts, [*starts[1:], len(block)]))
    for rows, columns in regions:
        step = max(1, _SCORES_PER_TILE // (columns.stop - columns.start))
        for start in range(0, len(rows), step):
            yield rows[start : start + step], columns


def select_top_k_per_row(
    scores: np.ndarray, k: int, thresholds: np.ndarray | float
) -> tuple[np.ndarray, ...]:
    """Return indices that include each row's top ``k`` finite scores at or above its threshold.

    Also returns updated thresholds, each either unchanged or met by at least ``k`` scores in its
    row. BLAS may give identical targets scores that differ in the last bits, so scores within a
    small tolerance of the threshold are kept too. Only the first ``k`` exact ties can rank in the
    top ``k``, which keeps the result small even when a whole row is tied.
    """
    n_rows, width = scores.shape
    group_size = min(_SCORES_PER_MAXIMUM, max(1, width // (_MAXIMA_PER_MATCH * k)))
    maxima = (
        scores[:, : width - width % group_size]
        .reshape(n_rows, group_size, width // group_size)
        .max(axis=1)
    )
    if width >= k:
        maxima.partition(maxima.shape[1] - k, axis=1)
    thresholds = np.maximum(
        thresholds, maxima[:, -k] if width >= k else np.full(n_rows, -np.inf)
    )
    is_candidate = scores >= _subtract_tolerance(thresholds)[:, None]
    oversized_rows = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > 2 * k)
    is_tied = scores[oversized_rows] == thresholds[oversized_rows, None]
    is_candidate[oversized_rows] &= ~is_tied | (is_tied.cumsum(axis=1) <= k)
    return *np.divmod(np.flatnonzero(is_candidate), width), thresholds


def _subtract_tolerance(thresholds: np.ndarray) -> np.ndarray:
    return np.maximum(thresholds - 1e-12 * np.abs(thresholds), np.finfo(float).min)

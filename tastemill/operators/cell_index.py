"""Approximate nearest-neighbour search using an inverted file (IVF) index.

Targets are clustered into about sqrt(n) cells, and each query is compared only with the targets in
the cells whose centroids score highest for it. The number of cells to probe depends on the data,
so it is calibrated: a sample of queries is answered by exact search, and all queries then probe as
many cells as that sample needed to reach the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    explode,
    flatten,
    floor,
    min_by,
    sequence,
    transform,
)

from tastemill.config import SEED
from tastemill.functions.arrow import to_array, to_lists, to_matrix
from tastemill.functions.draws import random_int_below, random_key
from tastemill.functions.vectors import array_literal, is_nonzero
from tastemill.operators.blocks import (
    Blocks,
    get_block_rows,
    hash_bucket,
    sum_over_batches,
)
from tastemill.operators.joins import lookup_join
from tastemill.operators.nearest import MATCH_SCHEMA, TopKMatcher
from tastemill.session import run_concurrently
from tastemill.sources.storage import stage
from tastemill.sources.tables import create_small_df

CALIBRATION_QUERIES = 512

_CLUSTERING_STEPS = 4
_SHORTLIST_GROWTH, _MAX_SHORTLIST = 4, 2000
_PAIR_COLUMNS = ["query_id", "target_id"]
# Vectors are quantized to multiples of this before summing, so the result does not depend on
# summation order.
_RESOLUTION = 2.0**-20
_SCORES_PER_PASS = 1 << 22


@dataclass(frozen=True)
class CellCentroids:
    """Cluster centroids, ranked by distance if ``by_distance`` is set, otherwise by dot product."""

    centres: np.ndarray
    by_distance: bool = True

    @classmethod
    def fit(cls, targets: DataFrame, n_cells: int, seed: int = SEED) -> CellCentroids:
        """Run k-means on ``targets``, which must be non-empty. Only the centroids are collected."""
        random_vector = min_by("vec", random_key(seed, "cells", "target_id")).alias(
            "vec"
        )
        initial_centroids = (
            targets.groupBy(hash_bucket(n_cells, "target_id"))
            .agg(random_vector)
            .toArrow()
        )
        centroids = cls(np.unique(to_matrix(initial_centroids["vec"]), axis=0))
        for _ in range(_CLUSTERING_STEPS):
            sums = sum_over_batches(targets.select("vec"), centroids._sums)
            sums = sums.reshape(len(centroids.centres), -1)
            sums = sums[sums[:, -1] > 0]
            centroids = cls(sums[:, :-1] / sums[:, -1:])
        return centroids

    def affinity(self, vectors: np.ndarray) -> np.ndarray:
        """Score each vector against each centroid; higher is better."""
        return (
            vectors @ self.centres.T
            - self.by_distance * np.square(self.centres).sum(1) / 2
        )

    def best(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """Return the top ``n`` cells for each vector."""
        n_chunks = 1 + len(vectors) * len(self.centres) // _SCORES_PER_PASS
        chunks = np.array_split(vectors, n_chunks)
        if n == 1:
            return np.vstack(
                [self.affinity(chunk).argmax(axis=1, keepdims=True) for chunk in chunks]
            )
        return np.vstack(
            [
                np.argpartition(-self.affinity(chunk), n - 1, axis=1)[:, :n]
                for chunk in chunks
            ]
        )

    def best_for_column(self, vector_col: str, n: int) -> Column:
        """Apply ``best`` to an array column."""

        @arrow_udf("array<int>")
        def best_cells(column: pa.Array) -> pa.Array:
            return to_lists(self.best(to_matrix(column), n).astype(np.int32))

        # Mark as nondeterministic so the optimizer does not duplicate the UDF in inferred filters.
        return best_cells.asNondeterministic()(vector_col)

    def _sums(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return each cell's vector sum followed by its vector count, flattened, for one batch."""
        vectors = to_matrix(batch["vec"])
        vectors_with_count = np.column_stack(
            [np.round(vectors / _RESOLUTION) * _RESOLUTION, np.ones(len(batch))]
        )
        sums = np.zeros((len(self.centres), vectors_with_count.shape[1]))
        np.add.at(sums, self.best(vectors, 1)[:, 0], vectors_with_count)
        return sums.ravel()


def find_approximate_matches(
    matcher: TopKMatcher,
    queries: DataFrame,
    targets: DataFrame,
    recall: float,
    excluded_pairs: DataFrame | None = None,
    unit_vectors: bool = False,
    calibration_queries: int = CALIBRATION_QUERIES,
    seed: int = SEED,
) -> DataFrame:
    """Return approximate top-k matches at roughly the given ``recall``, with exact scores.

    If the matcher has a shortlist, targets are indexed by their tower embeddings; otherwise it must
    score by dot product. The probe count and shortlist size are calibrated on a seeded sample of
    ``calibration_queries`` queries. A query whose cells yield fewer than k matches falls back to
    exact search, so no result list is truncated.
    """
    spark = targets.sparkSession
    n_targets = targets.count()
    if not n_targets:
        return create_small_df(spark, MATCH_SCHEMA)
    vector_col = "tower" if matcher.shortlist else "vec"
    exact_matcher = replace(matcher, shortlist=None)
    # Probing and shortlisting both lose recall, so each gets half of the allowed loss.
    recall = (1 + recall) / 2 if matcher.shortlist else recall

    def calibrate() -> tuple[DataFrame, pa.Table, TopKMatcher]:
        sampled_queries = queries.filter(is_nonzero("vec")).orderBy(
            random_key(seed, "calibration", "query_id")
        )
        sampled_queries = stage(sampled_queries.limit(calibration_queries))
        search_inputs = (
            sampled_queries,
            targets,
            _get_excluded_pairs(sampled_queries, excluded_pairs),
        )
        if not matcher.shortlist:
            return (
                sampled_queries,
                exact_matcher.exact(*search_inputs).toArrow(),
                matcher,
            )
        return sampled_queries, *_calibrate_shortlist(matcher, search_inputs, recall)

    index, (sample, ground_truth, matcher) = run_concurrently(
        spark,
        partial(_CellIndex.build, targets, n_targets, vector_col, unit_vectors, seed),
        calibrate,
    )
    n_probes = index.probes_needed(sample, ground_truth, recall)
    matches = stage(index.search(matcher, queries, excluded_pairs, n_probes))

    kth_matches = matches.filter(col("rank") == matcher.k)
    incomplete_queries = stage(queries.join(kth_matches, "query_id", "left_anti"))
    if incomplete_queries.isEmpty():
        return matches
    fallback_matches = index.search(
        exact_matcher,
        incomplete_queries,
        _get_excluded_pairs(incomplete_queries, excluded_pairs),
    )
    return matches.join(incomplete_queries, "query_id", "left_anti").unionByName(
        fallback_matches
    )


@dataclass(frozen=True)
class _CellIndex:
    """An IVF index of targets on the vector column ``space``, with the centroids used for probing."""

    space: str
    probing: CellCentroids
    blocks: Blocks
    blocks_of_probes: Column

    @classmethod
    def build(
        cls,
        targets: DataFrame,
        n_targets: int,
        vector_col: str,
        by_distance: bool,
        seed: int,
    ) -> _CellIndex:
        target_vectors = targets.select("target_id", col(vector_col).alias("vec"))
        centroids = CellCentroids.fit(target_vectors, math.isqrt(n_targets), seed)
        indexed_targets = stage(
            targets.withColumn("cell", centroids.best_for_column(vector_col, 1)[0])
        )
        probe_centroids = CellCentroids(centroids.centres, by_distance)
        return cls(
            vector_col,
            probe_centroids,
            *_pack_cells(indexed_targets, len(centroids.centres), seed),
        )

    def search(
        self,
        matcher: TopKMatcher,
        queries: DataFrame,
        excluded_pairs: DataFrame | None,
        n_probes: int | None = None,
    ) -> DataFrame:
        """Find matches in each query's top ``n_probes`` cells, or in all cells by default."""
        if n_probes is None:
            return matcher.in_all(queries, self.blocks, excluded_pairs)
        routed_queries = queries.withColumn(
            "probes", self.probing.best_for_column(self.space, n_probes)
        )
        routed_queries = routed_queries.withColumn(
            "block", explode(self.blocks_of_probes)
        )
        return matcher.in_blocks(routed_queries, self.blocks, excluded_pairs)

    def probes_needed(
        self, sample: DataFrame, ground_truth: pa.Table, recall: float
    ) -> int:
        """Return the minimum number of probes per query that reaches ``recall`` on the sample."""
        if not len(ground_truth):
            return 1
        matches = sample.sparkSession.createDataFrame(ground_truth).join(
            broadcast(sample), "query_id"
        )
        target_cells = self.blocks.table.select("target_id", "cell")
        match_cells = (
            target_cells.join(broadcast(matches), "target_id")
            .select(self.space, "cell")
            .toArrow()
        )
        vectors, vector_idx = np.unique(
            to_matrix(match_cells[self.space]), axis=0, return_inverse=True
        )
        cell_ranks = np.argsort(
            np.argsort(-self.probing.affinity(vectors), axis=1), axis=1
        )
        required_probes = 1 + cell_ranks[vector_idx, to_array(match_cells["cell"])]
        return int(np.quantile(required_probes, recall, method="higher"))


def _pack_cells(
    indexed_targets: DataFrame, n_cells: int, seed: int
) -> tuple[Blocks, Column]:
    """Pack the cells contiguously into blocks, so an oversized cell spans several blocks.

    Also returns the expression that maps a query's ``probes`` to block ids.
    """
    counts_by_cell = dict(indexed_targets.groupBy("cell").count().collect())
    sizes = np.array([counts_by_cell.get(cell, 1) for cell in range(n_cells)])
    offsets = array_literal([0, *sizes.cumsum()], "bigint")
    capacity = get_block_rows(indexed_targets.sparkSession)

    def block_at(position: Column) -> Column:
        return floor(position / capacity).cast("int")

    def blocks_for_cell(cell: Column) -> Column:
        return sequence(block_at(offsets[cell]), block_at(offsets[cell + 1] - 1))

    start = offsets[col("cell")]
    end = offsets[col("cell") + 1]
    position = start + random_int_below(end - start, seed, "block", "target_id")
    blocked_targets = indexed_targets.withColumn("block", block_at(position))
    probed_blocks = array_distinct(flatten(transform("probes", blocks_for_cell)))
    return (
        Blocks(blocked_targets, math.ceil(sizes.sum() / capacity), capacity),
        probed_blocks,
    )


def _get_excluded_pairs(
    queries: DataFrame, excluded_pairs: DataFrame | None
) -> DataFrame | None:
    if excluded_pairs is None:
        return None
    return stage(
        lookup_join(excluded_pairs, queries.select("query_id"), "query_id", "left_semi")
    )


def _calibrate_shortlist(
    matcher: TopKMatcher,
    search_inputs: tuple[DataFrame, DataFrame, DataFrame | None],
    recall: float,
) -> tuple[pa.Table, TopKMatcher]:
    """Return the sample's exact matches and a matcher whose shortlist reaches ``recall`` on them.

    If the search depth would exceed ``_MAX_SHORTLIST``, shortlisting is disabled and the tower
    embeddings are used only to select cells.
    """
    (sample, targets, excluded_pairs), depth = (
        search_inputs,
        _SHORTLIST_GROWTH * matcher.shortlist,
    )
    query_towers = sample.selectExpr("query_id", "tower AS vec")
    target_towers = targets.selectExpr("target_id", "tower AS vec")

    def retrieve_candidates() -> pa.Table:
        return (
            TopKMatcher(depth)
            .exact(query_towers, target_towers, excluded_pairs)
            .toArrow()
        )

    spark = sample.sparkSession
    exact_matcher = replace(matcher, shortlist=None)
    ground_truth, candidates = run_concurrently(
        spark,
        lambda: exact_matcher.exact(*search_inputs).toArrow(),
        retrieve_candidates,
    )
    while len(ground_truth):
        ranks = (
            ground_truth.select(_PAIR_COLUMNS)
            .join(candidates, _PAIR_COLUMNS)["rank"]
            .fill_null(depth + 1)
        )
        required_depth = int(np.quantile(to_array(ranks), recall, method="higher"))
        if required_depth <= depth:
            return ground_truth, replace(
                matcher, shortlist=max(required_depth, matcher.shortlist)
            )
        depth *= _SHORTLIST_GROWTH
        if depth > _MAX_SHORTLIST:
            return ground_truth, exact_matcher
        candidates = retrieve_candidates()
    return ground_truth, matcher

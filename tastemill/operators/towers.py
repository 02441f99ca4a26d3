"""Approximate a pairwise scoring network with the dot product of two towers.

A network cannot be indexed for search, but its score matrix is approximately low-rank and can be
reconstructed from a few rows and columns. A query is represented by its scores against a set of
anchor targets, and a target by its scores against a set of anchor queries (a CUR decomposition, as
in Yadav et al., 2022). The distance between two target embeddings reflects how differently queries
score them, so they are also suitable for clustering in an inverted file (IVF) index.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tastemill.config import SEED
from tastemill.functions.arrow import to_lists, to_matrix
from tastemill.functions.draws import random_key
from tastemill.functions.heads import Head
from tastemill.session import run_concurrently

ANCHORS, RANK = 128, 24

# Singular values at or below this fraction of the largest are treated as numerical noise.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Towers:
    """Anchors encoded by ``head``, and the projections from anchor scores to tower embeddings."""

    head: Head
    left_anchors: np.ndarray
    right_anchors: np.ndarray
    query_basis: np.ndarray
    target_basis: np.ndarray

    @classmethod
    def fit(
        cls,
        head: Head,
        queries: DataFrame,
        targets: DataFrame,
        n_anchors: int = ANCHORS,
        rank: int = RANK,
        seed: int = SEED,
    ) -> Towers | None:
        """Fit on a seeded sample of ``n_anchors`` rows per side; return None if either is empty."""

        def sample_anchors(df: DataFrame, id_col: str) -> np.ndarray:
            sampled_df = df.orderBy(random_key(seed, "anchors", id_col)).limit(
                n_anchors
            )
            return np.array([row.vec for row in sampled_df.collect()])

        jobs = partial(sample_anchors, queries, "query_id"), partial(
            sample_anchors, targets, "target_id"
        )
        left, right = run_concurrently(queries.sparkSession, *jobs)
        if not len(left) or not len(right):
            return None
        left, right = head.left(left), head.right(right)
        u, singular_values, vt = np.linalg.svd(
            head.grid(left, right), full_matrices=False
        )
        singular_values[singular_values <= _EPSILON * singular_values[0]] = np.inf
        return cls(head, left, right, (vt.T / singular_values)[:, :rank], u[:, :rank])

    def for_queries(self, queries: DataFrame) -> DataFrame:
        """Add each query's embedding as the ``tower`` column."""
        head = self.head
        anchors = self.right_anchors
        basis = self.query_basis
        return _with_tower(
            queries, lambda vectors: head.grid(head.left(vectors), anchors) @ basis
        )

    def for_targets(self, targets: DataFrame) -> DataFrame:
        """Add each target's embedding as the ``tower`` column."""
        head = self.head
        anchors = self.left_anchors
        basis = self.target_basis
        return _with_tower(
            targets, lambda vectors: head.grid(anchors, head.right(vectors)).T @ basis
        )


def _with_tower(
    df: DataFrame, embed_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    @arrow_udf("array<float>")
    def tower_udf(vectors: pa.Array) -> pa.Array:
        return to_lists(embed_fn(to_matrix(vectors)).astype(np.float32))

    return df.withColumn("tower", tower_udf("vec"))

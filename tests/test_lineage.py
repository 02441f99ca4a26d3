"""Lineage tests linking trials to data, failures to causes, and served recommendations to both."""

import json
import math
import os
from dataclasses import replace

import pytest

from tastemill.config import RecommenderConfig, SearchConfig, SearchSpace
from tastemill.plans.tuning import TrainedRun
from tastemill.sources.runs import Trial
from tastemill.sources.storage import write_table
from tastemill.sources.tables import checksum, create_small_df

FAST_SEARCH_CONFIG = SearchConfig(
    SearchSpace(("deep",), embedding_size=(3, 5), epochs=(1, 1))
)
FAST_RECOMMENDER_CONFIG = RecommenderConfig(
    search=replace(FAST_SEARCH_CONFIG, max_evals=1), max_k=2, map_kind="linear"
)


def fake_train(store, run_id, params, *args):
    """Return a stub run with no weights, whose objective worsens as the run ID increases."""
    return TrainedRun(Trial(run_id, params, -1 / run_id, basis=args[-1]), {})


def list_part_files(base_dir, pattern):
    return sorted(base_dir.glob(f"{pattern}/**/part-*"))


def test_checksum_detects_changes_and_ignores_row_order(spark):
    def compute_checksum(*rows):
        return checksum(create_small_df(spark, "a int, b int", rows))

    assert compute_checksum((1, 2), (3, None)) == compute_checksum((3, None), (1, 2))
    assert (
        len(
            {
                compute_checksum(),
                compute_checksum((3, None)),
                compute_checksum((None, 3)),
                compute_checksum(*[(3, None)] * 3),
            }
        )
        == 4
    )

"""Sum word or n-gram weights per document, using a weight table of any size.

Word frequencies are extremely skewed, so the join is split in two. The hot keys, up to a fixed
limit, are broadcast and never shuffled. The long tail has no hot keys and uses a shuffle hash join.
A fixed-size Bloom filter drops most keys that have no weight before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, xxhash64

from tastemill.functions.arrow import to_array
from tastemill.llm import bloom
from tastemill.llm.batches import SLICE_BYTES, map_texts, slice_batches
from tastemill.llm.joins import is_frequent

MAX_HOT_KEYS = 1 << 19
_FILTER_WORDS = 1 << 19


class TermBatch(NamedTuple):
    """Lookup keys for a batch slice: the weight of ``keys[i]`` is added to text ``rows[i]``."""

    keys: np.ndarray
    rows: np.ndarray
    n_tokens: np.ndarray
    extra: np.ndarray


def sum_weights(
    docs_df: DataFrame,
    weights_df: DataFrame,
    make_kernel: Callable[[], Callable[[pa.Array], TermBatch]],
    max_hot_keys: int = MAX_HOT_KEYS,
    spare_memory: bool = True,
) -> DataFrame:
    """Return the total ``weight``, ``n_found``, ``n_tokens`` and ``extra`` for each ``doc_id``.

    ``weights_df`` is a materialized table of ``key, count, weight`` with one row per key. The
    kernel, created once per task, extracts the keys of a batch slice and computes ``n_tokens`` and
    ``extra`` for each text. ``spare_memory`` uses smaller batches and slices at some CPU cost.
    """
    sc = docs_df.sparkSession.sparkContext
    is_hot = is_frequent(weights_df, "count", max_hot_keys)
    hot_df, tail_df = (
        weights_df.filter(cond).select("key", "weight") for cond in (is_hot, ~is_hot)
    )
    tail_filter = bloom.build(tail_df, _FILTER_WORDS)
    lookup_bc = sc.broadcast([*map(to_array, hot_df.toArrow().columns), tail_filter])

    def look_up_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_keys, hot_weights, bloom_filter = lookup_bc.value
        kernel = make_kernel()
        hot_index = pd.Index(hot_keys)
        for batch in slice_batches(
            batches, n_bytes=SLICE_BYTES // (2 if spare_memory else 1)
        ):
            keys, rows, n_tokens, extra = kernel(batch["text"])
            positions = hot_index.get_indexer(keys.view(np.int64))
            hits = np.flatnonzero(positions >= 0)
            misses = np.flatnonzero(positions < 0)
            candidates = misses[bloom.may_hold(bloom_filter, keys[misses])]
            sums = {
                "weight": np.bincount(
                    rows[hits], hot_weights[positions[hits]], len(batch)
                )
                + 0.0,
                "n_found": np.bincount(rows[hits], minlength=len(batch)),
                "n_tokens": n_tokens,
                "extra": extra,
            }
            sums = pa.record_batch(sums).to_struct_array()
            doc_ids = batch["doc_id"]
            columns = ["doc_id", "key", "sums"]
            yield pa.record_batch(
                [doc_ids, pa.nulls(len(doc_ids), pa.int64()), sums], columns
            )
            tail_lookups = [
                doc_ids.take(rows[candidates]),
                keys[candidates].view(np.int64),
            ]
            yield pa.record_batch(
                [*tail_lookups, pa.nulls(len(candidates), sums.type)], columns
            )

    sums_type = (
        "struct<weight: double, n_found: bigint, n_tokens: bigint, extra: double>"
    )
    texts_df = docs_df.select(col("doc_id").cast("bigint"), "text")
    schema = f"doc_id bigint, key bigint, sums {sums_type}"
    lookups_df = (
        map_texts(texts_df, look_up_weights, schema)
        if spare_memory
        else texts_df.mapInArrow(look_up_weights, schema)
    )
    # Hot-key partial sums pass through the join unmatched, keyed by a doc_id hash to avoid skew.
    join_key = coalesce(lookups_df["key"], xxhash64(lookups_df["doc_id"]))
    join_condition = (join_key == tail_df["key"]) & lookups_df["sums"].isNull()
    joined_df = lookups_df.join(tail_df.hint("shuffle_hash"), join_condition, "left")
    return joined_df.groupBy("doc_id").agg(
        F.sum(coalesce("weight", "sums.weight")).alias("weight"),
        (count("weight") + F.sum("sums.n_found")).alias("n_found"),
        F.sum("sums.n_tokens").alias("n_tokens"),
        F.sum("sums.extra").alias("extra"),
    )

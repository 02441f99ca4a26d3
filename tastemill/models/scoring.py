"""Batch scoring for a large number of users against an item catalogue that fits in one task.

A join would copy both embeddings into every row and serialize them all to Python. Instead, users
are hashed into buckets of bounded size. Each task receives a bucket's embeddings once, then
streams over that bucket's rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from tastemill.config import ENTITIES
from tastemill.functions.arrow import to_array, to_matrix
from tastemill.functions.heads import Layer
from tastemill.models.network import ROWS_PER_PASS
from tastemill.operators.blocks import get_block_rows, hash_bucket
from tastemill.operators.joins import find_hot_keys
from tastemill.operators.parcels import serialize_by_bucket, coalesce_tables, opened

_SCORING_BATCH_BYTES = 8 << 20
_OUTPUT_BATCH_ROWS = 10_000


def score_by_user(
    df: DataFrame, factors: Mapping[str, DataFrame], layers: Sequence[Layer], width: int
) -> DataFrame:
    """Score user-item pairs, replacing the ``meta`` column with ``_known`` and ``_score``.

    The result is equivalent to joining both embedding tables. To avoid skew, a hot user's rows are
    salted across all buckets and the user's embedding is replicated to each one.
    """
    spark = df.sparkSession
    users, items = (
        factors[entity].select(f"{entity}_id", "vec") for entity in ENTITIES
    )
    n_cores = spark.sparkContext.defaultParallelism
    n_buckets = n_cores * max(
        1, math.ceil(users.count() / (n_cores * get_block_rows(spark)))
    )
    is_hot = col("user_id").isin(list(find_hot_keys(df, "user_id")))
    user_bucket = hash_bucket(n_buckets, col("user_id").cast("bigint"))
    salted_bucket = hash_bucket(n_buckets, "item_id", spark_partition_id())
    target_buckets = when(is_hot, sequence(lit(0), lit(n_buckets - 1))).otherwise(
        array(user_bucket)
    )
    vectors = serialize_by_bucket(
        users.withColumn("bucket", explode(target_buckets)), col("bucket")
    )
    pairs = serialize_by_bucket(df, when(is_hot, salted_bucket).otherwise(user_bucket))
    broadcast_items = spark.sparkContext.broadcast(items.toArrow())

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_embeddings = _ProjectedEmbeddings(broadcast_items.value, 1, layers, width)
        empty_users = _ProjectedEmbeddings(broadcast_items.value[:0], 0, layers, width)
        users_by_bucket = {}
        input_records = (record for batch in batches for record in zip(*batch.columns))
        for (bucket, has_rows), records in groupby(
            input_records, lambda record: record[::2]
        ):
            tables = (opened(payload) for _, payload, _ in records)
            if not has_rows.as_py():
                users_by_bucket = {
                    bucket: _ProjectedEmbeddings(
                        pa.concat_tables(tables), 0, layers, width
                    )
                }
                continue
            for table in coalesce_tables(tables, _SCORING_BATCH_BYTES):
                scored = _append_scores(
                    table,
                    users_by_bucket.get(bucket, empty_users),
                    item_embeddings,
                    layers,
                )
                yield from scored.to_batches(_OUTPUT_BATCH_ROWS)

    passthrough_fields = list(df.drop("meta").schema.toNullable())
    return (
        vectors.withColumn("has_rows", lit(False))
        .union(pairs.withColumn("has_rows", lit(True)))
        .repartitionById(n_buckets, "bucket")
        .sortWithinPartitions("bucket", "has_rows")
        .mapInArrow(
            score_partition,
            StructType(passthrough_fields)
            .add("_known", "boolean")
            .add("_score", "double"),
        )
    )


class _ProjectedEmbeddings:
    """User or item embeddings projected through the first layer, with an id-to-index lookup.

    Without layers, the embeddings are stored as is. The last row is all zeros, for unknown ids.
    """

    def __init__(
        self, vectors: pa.Table, side: int, layers: Sequence[Layer], width: int
    ):
        self.key = f"{ENTITIES[side]}_id"
        self.slot = f"{ENTITIES[side]}_slot"
        ids = vectors[0].cast(pa.int64())
        self.slots = pa.table({self.key: ids, self.slot: np.arange(len(ids))})
        self.terms = np.vstack(
            [to_matrix(vectors["vec"]).reshape(-1, width), np.zeros(width)]
        )
        if layers:
            self.terms = self.terms @ layers[0][0][side * width : (side + 1) * width]


def _append_scores(
    table: pa.Table,
    users: _ProjectedEmbeddings,
    items: _ProjectedEmbeddings,
    layers: Sequence[Layer],
) -> pa.Table:
    ids = {
        side.key: table[side.key].cast(pa.int64()).combine_chunks()
        for side in (users, items)
    }
    joined = pa.table({**ids, "row": np.arange(len(table))})
    for side in (users, items):
        joined = joined.join(
            side.slots, side.key, join_type="left outer", use_threads=False
        )
    table, outputs = table.take(joined["row"]).combine_chunks(), np.empty(len(joined))
    user_idx, item_idx = (
        to_array(joined[side.slot].fill_null(-1)) for side in (users, items)
    )
    meta = to_matrix(table["meta"])
    for start in range(0, len(table), ROWS_PER_PASS):
        chunk = slice(start, start + ROWS_PER_PASS)
        projections = users.terms.take(user_idx[chunk], axis=0), items.terms.take(
            item_idx[chunk], axis=0
        )
        outputs[chunk] = _compute_outputs(*projections, meta[chunk], layers)
    table = table.drop_columns("meta").append_column(
        "_known", pa.array((user_idx >= 0) & (item_idx >= 0))
    )
    return table.append_column("_score", pa.array(outputs))


def _compute_outputs(
    users: np.ndarray, items: np.ndarray, meta: np.ndarray, layers: Sequence[Layer]
) -> np.ndarray:
    """Compute the logit for each row from its projected user and item embeddings."""
    if not layers:
        return np.einsum("ij,ij->i", users, items)
    (kernel, bias), *remaining_layers = layers
    activations = users + items
    if meta.size:
        activations += meta @ kernel[-meta.shape[1] :]
    activations += bias
    for kernel, bias in remaining_layers:
        activations = np.maximum(activations, 0, out=activations) @ kernel + bias
    return activations[:, 0]

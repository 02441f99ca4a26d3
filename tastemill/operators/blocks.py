"""Block nested-loop comparison of rows with a table, without materializing the cross join.

Top-N scoring, nearest neighbours and tag disjointness have no join key. One side is partitioned
into blocks that fit in a task, the other is streamed against each block, and a NumPy kernel emits
only the relevant pairs. A single-block table is broadcast; a larger one uses a shuffle join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, xxhash64

from tastemill.functions.arrow import to_array
from tastemill.operators.joins import fits_broadcast, lookup_join
from tastemill.operators.ordering import number_rows
from tastemill.session import parallelism
from tastemill.sources.storage import stage
from tastemill.sources.tables import create_small_df

BLOCK_ROWS_SETTING = "spark.tastemill.blockRows"

_MAX_TASKS_PER_PARTITION = 8
# Replicating a block for fewer rows than this is not worth the cost, even if a core is idle.
_MIN_ROWS_PER_COPY = 128

Kernel = Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def get_block_rows(spark: SparkSession) -> int:
    """Return the maximum number of vectors per task. The default is 32 MB at dimension 128."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, "32768"))


def fits_in_task(vectors: DataFrame) -> bool:
    """Return whether the vectors are broadcastable by Spark's size estimate or fit in one block."""
    return fits_broadcast(vectors) or vectors.count() <= get_block_rows(
        vectors.sparkSession
    )


@dataclass
class Blocks:
    """A table partitioned by its ``block`` column into ``count`` blocks of about ``capacity`` rows."""

    table: DataFrame
    count: int
    capacity: int

    @classmethod
    def by_hash(cls, df: DataFrame, key: str, capacity: int | None = None) -> Blocks:
        """Hash-partition a table by its unique ``key``. Narrow rows allow a larger ``capacity``."""
        capacity = capacity or get_block_rows(df.sparkSession)
        n_blocks = max(1, math.ceil(df.count() / capacity))
        return cls(
            df.withColumn("block", hash_bucket(n_blocks, key)), n_blocks, capacity
        )

    @classmethod
    def by_range(
        cls, df: DataFrame, order: Sequence[Column | str], capacity: int | None = None
    ) -> Blocks:
        """Range-partition a table by ``order``, which must have no ties.

        A row's global position is then independent of the capacity.
        """
        capacity = capacity or get_block_rows(df.sparkSession)
        n_blocks = max(1, math.ceil(df.count() / capacity))
        if n_blocks == 1:
            return cls(df.withColumn("block", lit(0)), n_blocks, capacity)
        df, _ = number_rows(df, order, "block")
        return cls(
            df.withColumn("block", expr(f"int(block div {capacity})")),
            n_blocks,
            capacity,
        )

    def address_all(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every block."""
        return rows.withColumn("block", explode(sequence(lit(0), lit(self.count - 1))))

    def apply(
        self,
        rows: DataFrame,
        key: str,
        kernel: Kernel,
        schema: str,
        expected_rows: Sequence[int] | None = None,
    ) -> DataFrame:
        """Run ``kernel(block, batches)`` on the rows routed to each non-empty block.

        ``key`` identifies the rows routed to a block and is hashed to distribute them across tasks.
        Pass ``expected_rows`` for each block to avoid counting them.
        """
        if self.count > 1:
            if expected_rows is None:
                rows = stage(rows)
                block_counts = stage(rows.groupBy("block").count())
            else:
                counts = enumerate(expected_rows)
                block_counts = create_small_df(
                    rows.sparkSession, "block int, count bigint", counts
                )
            return self._apply_shuffled(rows, block_counts, key, kernel, schema)
        broadcast_block = self._only_block

        def run_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if broadcast_block.value.num_rows:
                yield from kernel(broadcast_block.value, batches)

        return rows.mapInArrow(run_kernel, schema)

    @cached_property
    def _only_block(self) -> Broadcast:
        return self.table.sparkSession.sparkContext.broadcast(self.table.toArrow())

    def _apply_shuffled(
        self,
        rows: DataFrame,
        block_counts: DataFrame,
        key: str,
        kernel: Kernel,
        schema: str,
    ) -> DataFrame:
        """Apply the kernel via cogroup, replicating a block per ``capacity`` rows to avoid skew.

        When there are few blocks, they are replicated further so that every core has work.
        """
        tasks_per_block = (
            2 * rows.sparkSession.sparkContext.defaultParallelism // self.count
        )
        replicas_for_cores = (
            f"least({tasks_per_block - 1}, count div {_MIN_ROWS_PER_COPY})"
        )
        n_replicas = f"int(greatest(count div {self.capacity}, {replicas_for_cores})) + 1 AS _copies"
        block_counts = block_counts.selectExpr("block", n_replicas)

        def tile_id(replica: Column) -> Column:
            return (replica.cast("bigint") * self.count + col("block")).alias("_tile")

        salt = hash_bucket(col("_copies"), key)
        salted_rows = lookup_join(rows, block_counts, "block").select(
            *rows.columns, tile_id(salt)
        )
        replicas = (
            lookup_join(self.table, block_counts, "block", "inner")
            .withColumn("_copy", expr("explode(sequence(0, _copies - 1))"))
            .select(*self.table.columns, tile_id(col("_copy")))
        )

        def run_kernel(block: pa.Table, routed_rows: pa.Table) -> pa.Table:
            batches = routed_rows.drop_columns(["_tile", "_task"]).to_batches(
                max_chunksize=10_000
            )
            results = list(kernel(block, batches)) if block.num_rows else []
            return pa.Table.from_batches(results) if results else pa.table({})

        group_keys = ["_task", "_tile"]
        n_tasks = max(2, parallelism(rows.sparkSession))
        replicas, salted_rows = (
            side.withColumn("_task", expr(f"int(_tile % {n_tasks})"))
            .repartitionById(n_tasks, "_task")
            .groupBy(group_keys)
            for side in (replicas, salted_rows)
        )
        return replicas.cogroup(salted_rows).applyInArrow(run_kernel, schema)


def group_round_robin(rows: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by an id below ``n_groups``, partitioning round-robin since hashing would be uneven."""
    # Use at least two partitions, because Spark reshuffles a single partition before a cogroup.
    n_tasks = max(
        2, min(n_groups, _MAX_TASKS_PER_PARTITION * parallelism(rows.sparkSession))
    )
    return rows.repartitionById(n_tasks, group_col).groupBy(group_col)


def hash_bucket(n_buckets: Column | int, *key: Column | str) -> Column:
    """Hash keys uniformly into buckets 0 to ``n_buckets`` - 1."""
    return pmod(xxhash64(*key), n_buckets).cast("int")


def sum_over_batches(
    rows: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Return the element-wise sum of the fixed-size 1-D arrays ``batch_fn`` computes per batch."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches))
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"place": np.arange(len(total)), "value": total})

    partial_sums = rows.mapInArrow(sum_partition, "place bigint, value double")
    totals = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return to_array(totals.sort_by("place")["value"])

"""A fixed-size filter for the frequent keys of a corpus, with few false positives.

Key counts are upper-bounded by a sketch with one shard per shuffle partition, so the sketch scales
with the job while each task holds one fixed-size shard. Only a bitmap of the cells that reach the
minimum count is collected. Collisions in the sketch or the bitmap can cause false positives, but
never false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from tastemill.functions.arrow import to_array
from tastemill.llm.batches import map_texts, slice_batches
from tastemill.session import parallelism

BITMAP_WORDS = 1 << 21

# Each 32-bit entry packs a cell index within its shard and a count. A saturated count is treated
# as having reached min_count.
_CELL_BITS, _COUNT_BITS = 22, 10
_SATURATED_COUNT = (1 << _COUNT_BITS) - 1


@dataclass(frozen=True)
class FrequentHashFilter:
    """Approximate membership filter for frequent 64-bit hashes."""

    n_shards: int
    bitmap: Broadcast

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        extract_keys: Callable[[pa.RecordBatch], np.ndarray],
        min_count: int,
        bitmap_words: int = BITMAP_WORDS,
    ) -> FrequentHashFilter:
        """Build the filter by counting the keys that ``extract_keys`` returns for each batch slice.

        ``docs_df`` must have a ``text`` column.
        """
        spark = docs_df.sparkSession
        n_shards = parallelism(spark)

        def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                yield _build_shard_entries(
                    _hash_to_cells(extract_keys(batch), n_shards)
                )

        def find_frequent_cells(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            cells = np.flatnonzero(_sum_cell_counts(batches, min_count) >= min_count)
            yield pa.record_batch({"cell": cells + (key[0].as_py() << _CELL_BITS)})

        entries_df = map_texts(docs_df, count_keys, "shard int, entries binary")
        by_shard = entries_df.repartitionById(n_shards, "shard").groupBy("shard")
        bitmap_df = (
            by_shard.applyInArrow(find_frequent_cells, "cell bigint")
            .groupBy(shiftright("cell", 6) % bitmap_words)
            .agg(expr("bit_or(shiftleft(1L, int(cell & 63)))"))
        )
        indices, values = map(to_array, bitmap_df.toArrow().columns)
        bitmap = np.zeros(bitmap_words, np.int64)
        bitmap[indices] = values
        return cls(n_shards, spark.sparkContext.broadcast(bitmap))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is false only for keys that are definitely infrequent."""
        cells = _hash_to_cells(keys, self.n_shards)
        bitmap = self.bitmap.value
        return (bitmap[(cells >> 6) % len(bitmap)] >> (cells & 63) & 1).astype(bool)


def _hash_to_cells(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return (keys % np.uint64(n_shards << _CELL_BITS)).view(np.int64)


def _build_shard_entries(cells: np.ndarray) -> pa.RecordBatch:
    """Return one row per shard, with a packed entry for each of its distinct cells."""
    cells, counts = np.unique(cells, return_counts=True)
    entries = (cells << _COUNT_BITS | np.minimum(counts, _SATURATED_COUNT)).astype(
        "<u4"
    )
    starts = np.flatnonzero(np.diff(cells >> _CELL_BITS, prepend=-1))
    offsets = 4 * np.append(starts, len(cells)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries)]
    shards = (cells[starts] >> _CELL_BITS).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch({"shard": shards, "entries": packed})


def _sum_cell_counts(batches: Iterator[pa.RecordBatch], min_count: int) -> np.ndarray:
    totals = np.zeros(1 << _CELL_BITS, np.int64)
    for batch in batches:
        entries = np.frombuffer(b"".join(batch["entries"].to_pylist()), "<u4").astype(
            np.int64
        )
        counts = entries & _SATURATED_COUNT
        np.add.at(
            totals,
            entries >> _COUNT_BITS,
            np.where(counts < _SATURATED_COUNT, counts, min_count),
        )
    return totals

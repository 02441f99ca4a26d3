"""Helpers for applying vectorized kernels to a text column in size-bounded Arrow batches."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tastemill.functions.arrow import to_array

# Kernels allocate about 20x their input size in temporary arrays, so this bounds task memory.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], Sequence]


def map_texts(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` with a byte limit on batches, so that it handles rows of any size.

    Spark's default batches of 10,000 texts use hundreds of MB off-heap in the executor and again
    in its Python workers, so the session's batch size limit is set to ``SLICE_BYTES`` unless it is
    already configured. Workers are reused, so each task ends by releasing its memory to the OS.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    return df.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``n_bytes`` of data in ``column``."""
    for batch in filter(len, batches):
        byte_lengths = to_array(pc.binary_length(batch[column]).fill_null(0))
        split_points = (
            np.flatnonzero(np.diff(sizes_to_offsets(byte_lengths)[:-1] // n_bytes)) + 1
        )
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)
            # Arrow's memory pool would otherwise retain the peak allocation of the largest slice.
            pa.default_memory_pool().release_unused()


def annotate_texts(
    df: DataFrame,
    added_schema: str,
    kernel_factory: Callable[[], Kernel],
    keep_text: bool = False,
) -> DataFrame:
    """Compute the ``added_schema`` columns from ``text``, overwriting any with the same names.

    ``kernel_factory`` is called once per task. The kernel it returns maps a slice of texts to one
    sequence of values per added column. ``text`` is dropped unless ``keep_text`` is set.
    """
    added_fields = StructType.fromDDL(added_schema)
    arrow_types = [to_arrow_type(field.dataType) for field in added_fields]
    row_struct = struct("*").withField("text", lit("")).alias("row")
    packed_df = df.drop(*added_fields.names).select(
        row_struct, col("text").alias("text")
    )
    passthrough_cols = ["row", "text"] if keep_text else ["row"]
    output_schema = (
        packed_df.select(passthrough_cols)
        .schema.toNullable()
        .add("added", added_fields)
    )

    def annotate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        kernel = None
        for batch in slice_batches(batches):
            kernel = kernel or kernel_factory()
            arrays = list(map(pa.array, kernel(batch["text"]), arrow_types))
            annotations = pa.StructArray.from_arrays(arrays, added_fields.names)
            yield batch.select(passthrough_cols).append_column("added", annotations)

    annotated_df = map_texts(packed_df, annotate_partition, output_schema)
    if keep_text:
        return annotated_df.withColumn("row", row_struct_with_text()).select(
            "row.*", "added.*"
        )
    return annotated_df.select("row.*", "added.*").drop("text")


def row_struct_with_text() -> Column:
    """Return the ``row`` struct with its ``text`` field restored from the ``text`` column."""
    return col("row").withField("text", col("text"))


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    start_mask = np.ones(len(values), bool)
    start_mask[1:] = values[1:] != values[:-1]
    return start_mask


def run_lengths(start_mask: np.ndarray) -> np.ndarray:
    """Return the length of each run, given a boolean mask of run starts."""
    return np.diff(np.flatnonzero(start_mask), append=len(start_mask))


def _release_memory() -> None:
    """Release unused memory to the OS; glibc retains fragmented free pages until it is trimmed."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)

"""Batch serialization of narrow rows to reduce shuffle overhead.

A shuffle stores, compresses and sorts each row individually, which for a few ids costs several
times their size. Rows destined for the same NumPy kernel are therefore packed into in-memory
Parquet blobs (the ``parcel`` column).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame

from tastemill.functions.arrow import to_array

# Approximate number of bytes a task buffers before sorting and serializing rows by bucket.
_COALESCE_TARGET_BYTES = 32 << 20


def serialize_by_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    """Serialize rows into Parquet blobs by ``bucket``, returning ``bucket, parcel``.

    ``bucket`` must be non-null. A single bucket may produce multiple blobs.
    """

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in coalesce_tables(
            (pa.table(batch) for batch in batches), _COALESCE_TARGET_BYTES
        ):
            table = table.combine_chunks().sort_by("_bucket")
            buckets, starts = np.unique(to_array(table["_bucket"]), return_index=True)
            table, ends = table.drop_columns("_bucket"), [*starts[1:], len(table)]
            blobs = [
                _serialize_table(table[start:end]) for start, end in zip(starts, ends)
            ]
            yield pa.record_batch({"bucket": buckets, "parcel": blobs})

    bucketed_df = df.withColumn("_bucket", bucket.cast("int"))
    return bucketed_df.mapInArrow(serialize_batches, "bucket int, parcel binary")


def opened(parcel: pa.BinaryScalar) -> pa.Table:
    """Deserialize one Parquet blob into an Arrow table."""
    return pq.ParquetFile(pa.BufferReader(parcel.as_buffer())).read(use_threads=False)


def coalesce_tables(
    tables: Iterable[pa.Table], target_bytes: int
) -> Iterator[pa.Table]:
    """Concatenate non-empty tables, flushing whenever the buffer reaches ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _serialize_table(table: pa.Table) -> bytes:
    delta_encodings = {
        f.name: "DELTA_BINARY_PACKED" for f in table.schema if f.type == pa.int64()
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=[
            name for name in table.column_names if name not in delta_encodings
        ],
        column_encoding=delta_encodings,
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()

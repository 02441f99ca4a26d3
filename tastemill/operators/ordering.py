"""Ranks, running totals and row numbers computed without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    get,
    lead,
    lit,
    log2,
    max_by,
    min_by,
    monotonically_increasing_id,
    rint,
    row_number,
    shiftright,
    signum,
)

from tastemill.functions.vectors import array_literal
from tastemill.sources.storage import stage

_BUCKETS_PER_DOUBLING = 256
# monotonically_increasing_id stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def top_k(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` column.

    Spark limits each group to ``k`` rows per input partition before the shuffle, so a skewed
    group is never sent to one task in full. This optimization applies for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers by ``order`` and return the result with its row count.

    ``order`` must have no ties. Rows are range-partitioned, sorted and numbered within each
    partition, then offset by the total size of the preceding partitions.
    """
    sorted_df = stage(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_sizes = [counts.get(i, 0) for i in range(max(counts, default=0) + 1)]
    offset = get(
        array_literal(accumulate(partition_sizes, initial=start), "bigint"),
        partition_id,
    )
    return sorted_df.withColumn(
        output_col, offset + col(output_col) % 2**_ROW_OFFSET_BITS
    ), sum(partition_sizes)


def magnitude_bucket(value: Column | str) -> Column:
    """Map ``value`` to an order-preserving bucket on a logarithmic scale.

    Each bucket has a relative width under 0.3%, or fewer than 50,000 distinct floats, so buckets
    stay small for any distribution without scanning the data first.
    """
    unsigned_bucket = rint((log2(F.abs(value)) + 1100) * _BUCKETS_PER_DOUBLING)
    return coalesce(signum(value) * unsigned_bucket, lit(0.0))


@dataclass(frozen=True)
class BucketedOrder:
    """An ordering by ``column`` within non-null ``groups``, bucketed to run windows in parallel.

    A window runs within each bucket, and one summary row per bucket carries state across buckets.
    ``column`` must be unique within a group, and ``bucket`` must be non-decreasing in ``column``.
    """

    groups: Sequence[str]
    column: str
    bucket: Column
    descending: bool = False

    def bucketed(self, df: DataFrame) -> DataFrame:
        """Add ``_bucket`` and repartition by group and bucket, once for all downstream steps."""
        if "_bucket" in df.columns:
            return df
        return df.withColumn("_bucket", self.bucket).repartition(*self._keys)

    def levels(self) -> list[tuple[list[str], WindowSpec]]:
        """Return the partition keys and ordered window within a bucket, then across buckets."""
        direction = desc if self.descending else asc
        specs = [(self._keys, self.column), (list(self.groups), "_bucket")]
        return [
            (keys, Window.partitionBy(keys).orderBy(direction(sort_col)))
            for keys, sort_col in specs
        ]

    def running_totals(self, df: DataFrame, *weight_cols: str) -> DataFrame:
        """Add the inclusive running sum ``<weight>_so_far`` and the group sum ``<weight>_total``."""
        df = self.bucketed(df)
        (_, within_bucket), (_, across_buckets) = self.levels()
        running_window = within_bucket.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_window = across_buckets.rowsBetween(Window.unboundedPreceding, -1)
        full_window = across_buckets.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        bucket_sums = df.groupBy(self._keys).agg(
            *[F.sum(name).alias(name) for name in weight_cols]
        )
        offsets = bucket_sums.select(
            *self._keys,
            *[
                F.sum(name).over(preceding_window).alias(f"{name}_so_far")
                for name in weight_cols
            ],
            *[
                F.sum(name).over(full_window).alias(f"{name}_total")
                for name in weight_cols
            ],
        )
        return df.join(offsets, self._keys).withColumns(
            {
                f"{name}_so_far": coalesce(f"{name}_so_far", lit(0))
                + F.sum(name).over(running_window)
                for name in weight_cols
            }
        )

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``is_first`` and the next row's values, which must be non-null, as ``next_<column>``."""
        df = self.bucketed(df)
        (_, within_bucket), (_, across_buckets) = self.levels()
        first_by = max_by if self.descending else min_by
        first_rows = df.groupBy(self._keys).agg(
            *[first_by(c, self.column).alias(c) for c in columns]
        )
        boundaries = first_rows.select(
            *self._keys,
            (row_number().over(across_buckets) == 1).alias("is_first"),
            *[lead(c).over(across_buckets).alias(f"next_{c}") for c in columns],
        )
        next_cols = {
            f"next_{c}": coalesce(lead(c).over(within_bucket), f"next_{c}")
            for c in columns
        }
        is_first = col("is_first") & (row_number().over(within_bucket) == 1)
        return df.join(boundaries, self._keys).withColumns(
            {"is_first": is_first, **next_cols}
        )

    @property
    def _keys(self) -> list[str]:
        return [*self.groups, "_bucket"]

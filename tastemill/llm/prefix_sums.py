"""Compute global prefix sums without moving the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, spark_partition_id

from tastemill.functions.vectors import array_literal
from tastemill.sources.storage import stage


def with_prefix_sums(
    rows: DataFrame, order: Sequence[Column | str], **sum_cols: str
) -> DataFrame:
    """For each ``name=column``, add ``name`` as the sum of ``column`` over all preceding rows.

    Rows are range-partitioned by ``order``. A window sums within each partition, and one collected
    row of totals per partition provides the offsets. The order of tied rows is unspecified.
    """
    partitioned = stage(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    totals_df = partitioned.groupBy("_range").agg(
        *[F.sum(c).alias(name) for name, c in sum_cols.items()]
    )
    totals = {row["_range"]: row for row in totals_df.collect()}
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_prefix_sum(name: str) -> Column:
        sums = [
            totals[i][name] if i in totals else 0 for i in range(max(totals, default=0))
        ]
        data_type = totals_df.schema[name].dataType.simpleString()
        offset = get(array_literal(accumulate(sums, initial=0), data_type), "_range")
        return offset + coalesce(F.sum(sum_cols[name]).over(preceding_window), lit(0))

    return partitioned.withColumns(
        {name: build_prefix_sum(name) for name in sum_cols}
    ).drop("_range")

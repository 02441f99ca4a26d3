"""Helpers for joining narrow lookup tables to wide text rows with minimal shuffling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    length,
    lit,
    shiftright,
    struct,
)
from pyspark.sql.types import IntegralType

from tastemill.operators.joins import lookup_join
from tastemill.operators.ordering import top_k
from tastemill.sources.storage import stage

BROADCAST_VALUES_SETTING = "spark.tastemill.llm.broadcastValues"
_DEFAULT_BROADCAST_LIMIT = 1_000_000


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of values that may be broadcast to avoid shuffling text."""
    return int(spark.conf.get(BROADCAST_VALUES_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def is_frequent(df: DataFrame, count_col: str, max_rows: int) -> Column:
    """Return a predicate for rows whose ``count_col`` reaches a frequency threshold.

    The threshold is the smallest power of two, starting at 2, that selects at most ``max_rows``.
    """
    histogram = dict(df.groupBy(length(F.bin(count_col)) - 1).count().collect())
    exponent = 1
    while sum(
        n_rows for bucket, n_rows in histogram.items() if bucket >= exponent
    ) > max(0, max_rows):
        exponent += 1
    return col(count_col) >= 1 << exponent


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str, width: Column | None = None
) -> DataFrame:
    """Join ``df`` to a numeric lookup table, using a broadcast join if the table is small.

    Shuffling text costs far more than Spark's broadcast threshold assumes, so the lookup table is
    broadcast if it has at most ``get_broadcast_limit`` values. For tables with array columns,
    ``width`` gives the number of values per row. Larger tables use a shuffle join with salted
    hot keys.
    """
    lookup = stage(lookup)
    n_values = lookup.agg(
        F.sum(lit(len(lookup.columns)) if width is None else width)
    ).first()[0]
    if (n_values or 0) <= get_broadcast_limit(df.sparkSession):
        return df.join(broadcast(lookup), key, how)
    return lookup_join(df, lookup, key, how)


def join_small_int_column(
    df: DataFrame, lookup: DataFrame, col_name: str, max_value: int
) -> DataFrame:
    """Join the integer column ``col_name`` (0 to ``max_value``) on ``doc_id``, defaulting to 0.

    Values are packed into bitmaps over blocks of 64 ids, with one bitmap per bit of the value.
    When ids are dense, a single broadcast can therefore cover tens of millions of documents.
    """
    has_int_ids = all(
        isinstance(side.schema["doc_id"].dataType, IntegralType)
        for side in (df, lookup)
    )
    block_id = (
        shiftright(col("doc_id").cast("bigint"), 6) if has_int_ids else col("doc_id")
    )
    offset = "int(doc_id & 63)" if has_int_ids else "0"
    bit_cols = {f"_digit{bit}": bit for bit in range(max(1, max_value.bit_length()))}
    bitmaps = [
        expr(
            f"bit_or(shiftleft(bigint(getbit({col_name}, {bit})), {offset})) AS {column}"
        )
        for column, bit in bit_cols.items()
    ]
    lookup = (
        lookup.filter(col(col_name) > 0).groupBy(block_id.alias("_run")).agg(*bitmaps)
    )
    value_expr = " + ".join(
        f"getbit({column}, {offset}) * {1 << bit}" for column, bit in bit_cols.items()
    )
    joined = join_lookup(df.withColumn("_run", block_id), lookup, "_run", "left")
    return joined.select(*df.columns, expr(f"nvl({value_expr}, 0)").alias(col_name))


def filter_documents(docs: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Semi-join ``docs`` to ``ids`` on ``doc_id``, or anti-join if ``keep`` is false."""
    flagged = join_small_int_column(
        _pack_rows(docs), ids.selectExpr("doc_id", "1 AS listed"), "listed", 1
    )
    return flagged.filter(col("listed") == int(keep)).select("row.*")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the first row, ordered by text, for each non-null ``doc_id``.

    Only rows with duplicate ids are shuffled.
    """
    docs = docs.filter(isnotnull("doc_id"))
    duplicate_ids = stage(docs.groupBy("doc_id").count().filter("count > 1"))
    if duplicate_ids.isEmpty():
        return docs
    first_rows = top_k(
        _pack_rows(filter_documents(docs, duplicate_ids)), ["doc_id"], ["row.text"], 1
    )
    return filter_documents(docs, duplicate_ids, keep=False).union(
        first_rows.select("row.*")
    )


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct so that input column names cannot collide with helper columns."""
    return docs.select("doc_id", struct("*").alias("row"))

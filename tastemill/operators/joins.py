"""Skew-aware joins between a large DataFrame and a lookup table with one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
)

from tastemill.sources.storage import stage
from tastemill.sources.tables import create_small_df

_SALTS_PER_TASK = 4
_SAMPLE_FRACTION = 0.02
_MIN_HOT_ROWS = 8


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    max_bytes = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= max_bytes
    )


def sized(table: DataFrame) -> DataFrame:
    """Stage a derived table to get accurate size statistics, unless it is already broadcastable.

    The optimizer estimates an aggregate to be about as large as its input. Without this, joining
    per-item counts back to the ratings would shuffle all ratings.
    """
    return table if fits_broadcast(table) else stage(table)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    costly: bool = False,
    count: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``table`` on ``key``, salting hot keys to avoid skew.

    A small table is broadcast. Otherwise a single shuffle join is used, in which the rows of a hot
    key are salted by source partition and its lookup row is replicated for each salt. ``how`` can
    be any join type that drops unmatched rows of ``table``.

    ``count`` names a column of ``table`` that is roughly proportional to each key's row count.
    Without it, hot keys are detected by sampling ``df``; set ``costly`` to stage ``df`` first and
    avoid recomputing it.
    """
    if fits_broadcast(table):
        return df.join(broadcast(table), key, how)
    df = stage(df) if costly and not count else df
    hot_key_fractions = (
        find_hot_keys(table, key, count) if count else find_hot_keys(df, key)
    )
    if not hot_key_fractions:
        return df.join(table, key, how)
    salts = broadcast(_salts(df, key, hot_key_fractions))
    key_salts = coalesce("_salts", array(lit(0)))
    salt = get(key_salts, spark_partition_id() % size(key_salts))
    salted = df.join(salts, key, "left").withColumn("_salt", salt).drop("_salts")
    replicated = (
        table.join(salts, key, "left")
        .withColumn("_salt", explode(key_salts))
        .drop("_salts")
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def intersect_distinct(df: DataFrame, table: DataFrame) -> DataFrame:
    """Return the distinct rows of ``table`` that occur in ``df``, which may be heavily duplicated."""
    keys = table.columns
    if fits_broadcast(table):
        return df.select(keys).join(broadcast(table), keys, "left_semi").distinct()
    return df.select(keys).distinct().join(table, keys, "left_semi")


def find_hot_keys(df: DataFrame, key: str, count: str | None = None) -> dict:
    """Return the fraction of rows for each key exceeding a quarter of an average shuffle partition.

    Frequencies come from the ``count`` column or a sample. The cutoff bounds the number of hot keys
    by a multiple of the partition count. Hot keys affect only partitioning, never the output rows.
    """
    max_keys = _SALTS_PER_TASK * _get_shuffle_partitions(df)
    df = df.select(key, (col(count) if count else lit(1)).alias("_n")).dropna()
    grouped = (df if count else df.sample(_SAMPLE_FRACTION, seed=0)).rollup(key)
    top_counts = dict(
        grouped.agg(F.sum("_n").alias("_n")).orderBy(desc("_n")).take(max_keys + 1)
    )
    total = top_counts.pop(None, 0)
    threshold = max(_MIN_HOT_ROWS, total / max_keys)
    return {
        value: n_rows / total
        for value, n_rows in top_counts.items()
        if n_rows > threshold
    }


def flag_members(
    df: DataFrame, members: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add the boolean column ``flag_col``, indicating whether the row's key is in ``members``."""
    table = sized(members.select(key).distinct()).withColumn(flag_col, lit(True))
    return lookup_join(df, table, key).withColumn(flag_col, col(flag_col).isNotNull())


def _salts(df: DataFrame, key: str, hot_key_fractions: dict) -> DataFrame:
    """Assign each hot key salts in proportion to its frequency, at most one per partition."""
    n_partitions = _get_shuffle_partitions(df)
    max_salts = [
        (value, int(fraction * _SALTS_PER_TASK * n_partitions))
        for value, fraction in hot_key_fractions.items()
    ]
    schema = f"{df.select(key).schema.toDDL()}, _salt int"
    return (
        create_small_df(df.sparkSession, schema, max_salts)
        .coalesce(1)
        .withColumn("_salt", explode(sequence(lit(0), "_salt")))
        .groupBy(key, pmod(F.hash(key, "_salt"), n_partitions))
        .agg(F.min("_salt").alias("_salt"))
        .groupBy(key)
        .agg(sort_array(collect_list("_salt")).alias("_salts"))
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

"""Spark session setup and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("tastemill")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    if _is_untuned_local(spark):
        spark.conf.set(_SHUFFLE_PARTITIONS, parallelism(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the number of partitions needed to use all cores, based on the session config."""
    shuffle_partitions = (
        1 if _is_untuned_local(spark) else int(spark.conf.get(_SHUFFLE_PARTITIONS))
    )
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in submission order."""
    return list(iter_concurrent_results(spark, *actions))


def iter_concurrent_results(
    spark: SparkSession, *actions: Callable[[], Any]
) -> Iterator[Any]:
    """Like ``run_concurrently``, but yield results in submission order as they become available."""
    # Wrap each action separately so that each thread gets its own copy of the local properties.
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        for future in [pool.submit(copy_context().run, action) for action in actions]:
            yield future.result()


def _is_untuned_local(spark: SparkSession) -> bool:
    """Return whether the session is local and has no explicit shuffle partition count.

    Spark's default of 200 shuffle partitions is far too many for one machine.
    """
    return is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None

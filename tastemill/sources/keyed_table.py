"""A versioned Parquet table with one row per key and upsert support."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc_nulls_last, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from tastemill.session import parallelism
from tastemill.sources import storage
from tastemill.sources.tables import create_small_df


class KeyedTable:
    """A merge-on-read table stored in one folder as numbered versions, each a delta or a snapshot.

    An upsert writes only its own rows and never modifies existing files, so its cost scales with
    the change and an interrupted write leaves the table consistent. Rows are hash-bucketed by the
    first key column; the bucket count is the session's parallelism at the first upsert. Reads
    merge the deltas since the last snapshot. After ``max_changes`` deltas, the next upsert compacts
    the affected buckets into a new snapshot. Duplicate keys resolve to the row with the highest
    ``precedence`` values (nulls rank lowest), then the latest version. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        max_changes: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.max_changes = max_changes

    def version(self) -> int:
        """Return the latest version number, or -1 before the first upsert."""
        return max(map(_parse_version, self._names()), default=-1)

    def read(
        self, version: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, or the latest version by default.

        If ``near`` is given, prune the scan to the buckets that its first key column hashes to.
        """
        names = self._names(version)
        if not names:
            return create_small_df(self.spark, self.schema)
        return self._combine(
            self._parts(names, None if near is None else self._buckets_of([near]))
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace the rows in ``df``, which must have at most one row per key.

        A ``version`` at or below the latest is ignored, which makes replaying a micro-batch
        idempotent.
        """
        latest_version = self.version()
        if version is None:
            version = latest_version + 1
        elif version <= latest_version:
            return
        names = self._names()
        delta_names = _versions_since_snapshot(names)
        version_type = "changes"
        buckets = None
        if not names:
            version_type = "snapshot"
            buckets = list(range(parallelism(self.spark)))
            storage.write_json(self.spark, f"{self.folder}/buckets.json", len(buckets))
        elif len(delta_names) >= self.max_changes:
            df = storage.stage(df)
            version_type = "snapshot"
            buckets = self._buckets_of([df, *map(self._scan, delta_names)])
            df = self._combine([*self._parts(names, buckets), df])
        name = f"{version:010d}-{version_type}-{uuid.uuid4().hex}"
        if buckets is not None:
            storage.write_json(self.spark, f"{self.folder}/{name}.json", buckets)
        bucketed = df.withColumn("_bucket", self._bucket()).hint("rebalance", "_bucket")
        storage.write_table(bucketed, self.folder, name, "_bucket")

    def _names(self, version: int | None = None) -> list[str]:
        names = storage.list_committed_tables(self.spark, self.folder)
        return [
            name for name in names if version is None or _parse_version(name) <= version
        ]

    def _bucket(self) -> Column:
        key_field = StructType.fromDDL(self.schema)[self.keys[0]]
        n_buckets = storage.read_json(self.spark, f"{self.folder}/buckets.json")
        return pmod(xxhash64(col(key_field.name).cast(key_field.dataType)), n_buckets)

    def _buckets_of(self, dfs: list[DataFrame]) -> list[int]:
        keys = reduce(DataFrame.union, [df.select(self.keys[0]) for df in dfs])
        return sorted(
            row[0] for row in keys.select(self._bucket()).distinct().collect()
        )

    def _scan(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, _bucket int")
        df = reader.parquet(storage.table_path(self.folder, name))
        if buckets is not None:
            df = df.filter(f"_bucket IN ({', '.join(map(str, [-1, *buckets]))})")
        return df.drop("_bucket")

    def _parts(self, names: list[str], buckets: list[int] | None) -> list[DataFrame]:
        """Return the union of each bucket's latest snapshot, followed by the subsequent deltas."""
        n_buckets = storage.read_json(self.spark, f"{self.folder}/buckets.json")
        remaining = set(range(n_buckets) if buckets is None else buckets)
        snapshots = []
        for name in reversed(names):
            if "-snapshot-" in name and (remaining or not snapshots):
                covered = remaining & set(
                    storage.read_json(self.spark, f"{self.folder}/{name}.json")
                )
                snapshots += (
                    [self._scan(name, sorted(covered))]
                    if covered or not snapshots
                    else []
                )
                remaining -= covered
        deltas = [self._scan(name, buckets) for name in _versions_since_snapshot(names)]
        return [reduce(DataFrame.union, snapshots), *deltas]

    def _combine(self, dfs: list[DataFrame]) -> DataFrame:
        """Merge the deltas into the snapshot, deduplicating only the keys that changed."""
        snapshot, *deltas = dfs
        if not deltas:
            return snapshot
        changed_keys = reduce(
            DataFrame.union, [delta.select(self.keys) for delta in deltas]
        )
        if self.precedence:
            deltas = [snapshot.join(changed_keys, self.keys, "left_semi"), *deltas]
        unchanged = snapshot.join(changed_keys, self.keys, "left_anti")
        return unchanged.unionByName(self._winners(deltas)).select(snapshot.columns)

    def _winners(self, dfs: list[DataFrame]) -> DataFrame:
        if len(dfs) == 1:
            return dfs[0]
        indexed_dfs = [df.withColumn("_part", lit(i)) for i, df in enumerate(dfs)]
        order = [desc_nulls_last(column) for column in [*self.precedence, "_part"]]
        return (
            reduce(DataFrame.unionByName, indexed_dfs)
            .withColumn(
                "_place",
                row_number().over(Window.partitionBy(self.keys).orderBy(order)),
            )
            .filter("_place = 1")
            .drop("_part", "_place")
        )


def _parse_version(name: str) -> int:
    return int(name.split("-")[0])


def _versions_since_snapshot(names: list[str]) -> list[str]:
    return sorted(takewhile(lambda name: "-changes-" in name, reversed(names)))

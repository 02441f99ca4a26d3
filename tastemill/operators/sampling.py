"""Seeded samples of exact size that depend on neither row order nor partitioning.

Each row gets a random ``draw`` key. The sample of size n is the rows with the n smallest keys,
and the key where that ends is found from a few small histograms instead of a sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expm1,
    isnull,
    least,
    lit,
    log1p,
    sequence,
    shiftright,
    when,
)

from tastemill.config import SEED
from tastemill.functions.arrow import to_array
from tastemill.functions.draws import RANDOM_BITS, random_int_below, random_key
from tastemill.functions.vectors import search_sorted
from tastemill.operators.blocks import Blocks, get_block_rows
from tastemill.operators.joins import flag_members
from tastemill.session import parallelism
from tastemill.sources.storage import short_lived_shuffles, stage

_HISTOGRAM_BITS = 13
_CHUNK_ROWS = 1 << 16
_OVERSAMPLING_STDDEVS = 6
_EXPECTED_SIGHTINGS, _MIN_SIGHTINGS = 60, 10
# Counted times are far smaller than vectors, so their blocks hold more rows.
_TIMES_PER_VECTOR = 3
_TIME_KEY_BITS = 31


def repeat_rows(rows: DataFrame, times: str, index: str) -> DataFrame:
    """Repeat each row ``times`` times, numbered from 0. Long repeats are spread over tasks."""
    last = col(times) - 1
    short = rows.filter(last.between(0, _CHUNK_ROWS - 1)).withColumn("_first", lit(0))
    chunks = (
        rows.filter(last >= _CHUNK_ROWS)
        .withColumn("_first", explode(sequence(lit(0), last, lit(_CHUNK_ROWS))))
        .repartition(parallelism(rows.sparkSession), *rows.columns, "_first")
    )
    numbers = sequence("_first", least(last, col("_first") + (_CHUNK_ROWS - 1)))
    return short.unionByName(chunks).withColumn(index, explode(numbers)).drop("_first")


def with_draw_keys(rows: DataFrame, seed: int, purpose: str) -> DataFrame:
    """Add a random ``draw`` key to every row. Copies of one row draw independently."""
    return _number_duplicates(rows).select(
        *rows.columns, _draw_key_for_copy(rows, seed, purpose)
    )


def stage_with_draw_keys(rows: DataFrame, seed: int, purpose: str) -> DataFrame:
    """``with_draws``, staged. The keys would fill most of the table, so reading derives them."""
    with short_lived_shuffles(rows.sparkSession):
        copies = stage(_number_duplicates(rows).drop("_copies"), compact=True)
    return copies.select(*rows.columns, _draw_key_for_copy(rows, seed, purpose))


class ShuffledRows:
    """Rows in the random order of their ``draw`` keys, from which exact shares are cut."""

    def __init__(self, drawn: DataFrame, is_staged: bool = False):
        with short_lived_shuffles(drawn.sparkSession):
            self.rows = drawn if is_staged else stage(drawn)
        self._coarse = self._histogram(0, RANDOM_BITS)
        self.count = int(self._coarse.sum())

    def cut(self, n: int) -> int:
        """A key with exactly ``n`` rows below it, or all rows if there are fewer."""
        if n >= self.count:
            return 1 << RANDOM_BITS
        low, bits, counts = 0, RANDOM_BITS, self._coarse
        while True:
            bits = max(0, bits - _HISTOGRAM_BITS)
            bucket = int(np.searchsorted(np.cumsum(counts), n, side="right"))
            low += bucket << bits
            n -= int(counts[:bucket].sum())
            if n == 0:
                return low
            if bits == 0:
                raise RuntimeError(
                    "rows at the cut drew the same key; use another seed"
                )
            counts = self._histogram(low, bits)

    def first(self, n: int) -> DataFrame:
        """The first ``n`` rows, without their keys."""
        return self.rows.filter(col("draw") < self.cut(n)).drop("draw")

    def _histogram(self, low: int, bits: int) -> np.ndarray:
        """Row counts in equal buckets of the 2 ** bits keys from ``low`` up."""
        bucket = shiftright(col("draw") - low, max(0, bits - _HISTOGRAM_BITS)).alias(
            "bucket"
        )
        inside = self.rows.filter(col("draw").between(low, low + (1 << bits) - 1))
        found = inside.groupBy(bucket).count().toArrow()
        counts = np.zeros(1 << _HISTOGRAM_BITS, np.int64)
        counts[to_array(found["bucket"])] = to_array(found["count"])
        return counts


def sample_exact(
    rows: DataFrame, n: int, seed: int = SEED, purpose: str = "sample"
) -> DataFrame:
    """Exactly ``n`` rows drawn uniformly without replacement, or all if there are fewer.

    Only rows whose keys are low enough to stand a chance are shuffled and kept for the cut.
    """
    n_rows = rows.count()
    n_kept = n + _OVERSAMPLING_STDDEVS * (math.isqrt(n) + 1)
    while n < n_rows:
        contenders = ShuffledRows(
            _filter_by_draw_fraction(rows, n_kept / n_rows, seed, purpose)
        )
        if contenders.count >= n:
            return contenders.first(n)
        n_kept *= 2
    return rows


def _filter_by_draw_fraction(
    rows: DataFrame, share: float, seed: int, purpose: str
) -> DataFrame:
    """The rows whose ``draw`` lies in the lowest ``share`` of all keys.

    A row's hash fixes the lowest draw among its copies, and their other draws lie above that. So
    the hash alone rules out most rows before the shuffle, unless they have very many copies. Those
    rows show in a thin sample; the chance of missing one is below 1e-15.
    """

    def uniform(*key: str) -> Column:
        return (
            random_key(seed, purpose, *_row_identity_columns(rows), *key)
            / 2.0**RANDOM_BITS
        )

    thinned = rows
    passing = math.sqrt(_EXPECTED_SIGHTINGS * share)
    if passing < 0.5:
        hashed = rows.withColumn("_hash", uniform())
        sighted = hashed.sample(passing, seed=seed).groupBy("_hash").count()
        frequent = sighted.filter(col("count") >= _MIN_SIGHTINGS)
        flagged = flag_members(hashed, frequent, "_hash", "_frequent")
        thinned = flagged.filter(f"_frequent OR _hash < {passing}D").select(
            rows.columns
        )
    lowest = -expm1(log1p(-uniform()) / col("_copies"))
    draw = when(col("_copy") == 0, lowest).otherwise(
        lowest + (1 - lowest) * uniform("_copy")
    )
    kept = _number_duplicates(thinned).filter(draw < share)
    return kept.select(
        *rows.columns, (draw * 2.0**RANDOM_BITS).cast("bigint").alias("draw")
    )


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Add ``_copies``, how often the row occurs, and ``_copy``, which of those it is."""
    counted = rows.groupBy(rows.columns).agg(count("*").alias("_copies"))
    return repeat_rows(counted, "_copies", "_copy")


def _draw_key_for_copy(rows: DataFrame, seed: int, purpose: str) -> Column:
    return random_key(seed, purpose, *_row_identity_columns(rows), "_copy").alias(
        "draw"
    )


def _row_identity_columns(rows: DataFrame) -> list[Column | str]:
    """A hash skips nulls, so it is also told which columns are null."""
    return [*rows.columns, *map(isnull, rows.columns)]


class TimestampSampler:
    """The ``epoch_s`` of some rows, to be drawn from with replacement.

    One scan counts the rows per distinct time, and all else comes from that stored histogram. Each
    time covers a stretch of row positions. A new row draws a position, goes to the block of times
    that holds it and finds its stretch there.
    Times are lined up by their hash, which gives even blocks of any size without a global sort.
    """

    def __init__(self, observed: DataFrame):
        capacity = _TIMES_PER_VECTOR * get_block_rows(observed.sparkSession)
        key = shiftright(
            random_key(SEED, "times", "epoch_s"), RANDOM_BITS - _TIME_KEY_BITS
        )
        histogram = stage(
            observed.groupBy("epoch_s").agg(count("*").alias("n")), compact=True
        )
        n_blocks = histogram.count() // capacity + 1
        placed = {
            "key": key,
            "block": shiftright(key * n_blocks, _TIME_KEY_BITS).cast("int"),
        }
        times = histogram.withColumns(placed)
        self._blocks = Blocks(times, n_blocks, capacity)
        sizes = dict(times.groupBy("block").sum("n").collect())
        self._sizes = [sizes.get(block, 0) for block in range(n_blocks)]

    def assign(self, rows: DataFrame, n_rows: int, seed: int = SEED) -> DataFrame:
        """Add a random observed row's ``epoch_s`` to each of about ``n_rows`` distinct rows."""
        *starts, n_observed = accumulate(self._sizes, initial=0)
        position = random_int_below(max(1, n_observed), seed, "time", *rows.columns)
        addressed = rows.withColumn("position", position).withColumn(
            "block", search_sorted(col("position"), starts, "bigint") - 1
        )

        def look_up(
            times: pa.Table, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            epochs = times["epoch_s"].combine_chunks()
            order = to_array(
                pc.sort_indices(times, [(c, "ascending") for c in ("key", "epoch_s")])
            )
            ends = (
                starts[times["block"][0].as_py()] + to_array(times["n"])[order].cumsum()
            )
            for batch in batches:
                found = order[
                    np.searchsorted(ends, to_array(batch["position"]), side="right")
                ]
                batch = batch.drop_columns(["position", "block"])
                yield batch.append_column("epoch_s", epochs.take(found))

        schema = f"{rows.schema.toDDL()}, epoch_s bigint"
        expected = [max(0, n_rows) * size // max(1, n_observed) for size in self._sizes]
        return self._blocks.apply(addressed, "position", look_up, schema, expected)

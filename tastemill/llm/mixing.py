"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
``cumulative words of its source, including the document / source weight``. Sorting by finish time
interleaves the queues so that every prefix has the target proportions, and the mix is the longest
prefix within the budget. When a source is exhausted, its share is redistributed to the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnan,
    isnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from tastemill.config import require
from tastemill.functions.draws import random_key
from tastemill.llm.batches import annotate_texts
from tastemill.llm.joins import join_lookup, join_small_int_column
from tastemill.llm.prefix_sums import with_prefix_sums
from tastemill.llm.words import Words
from tastemill.operators.joins import lookup_join
from tastemill.operators.ordering import number_rows
from tastemill.sources.storage import stage


@dataclass(frozen=True)
class Mix:
    """Metadata that describes a data mix, without the document texts.

    - ``documents``: ``doc_id, source, size, source_size, target, copies``, one row per input row.
      ``target`` is the number of words that the row's source should contribute.
    - ``schedule``: ``doc_id, source, size, epoch, finish, start``, one row per sampled copy.
      ``start`` is the copy's word offset in the mix, so sorting by it gives the training order.
    """

    documents: DataFrame
    schedule: DataFrame

    def training_order(self) -> DataFrame:
        """Return the schedule as ``position, doc_id, source, epoch``, uniquely numbered from 0."""
        sort_cols = ["start", "size", "source", "epoch", "doc_id"]
        numbered, _ = number_rows(self.schedule, sort_cols, "position")
        return numbered.select("position", "doc_id", "source", "epoch")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of ``docs`` once per sampled copy, leaving its columns unchanged.

        ``doc_id`` alone determines the copy count for nearly all rows. A lookup by id and source is
        only needed when the id is null or is shared by sources with different copy counts.
        """
        copies = stage(
            self.documents.select(_document_key(), "doc_id", "copies").distinct()
        )
        min_copies = stage(copies.groupBy("doc_id").agg(F.min("copies").alias("n")))
        overrides = lookup_join(copies, min_copies, "doc_id").filter(
            "copies > nvl(n, 0)"
        )
        df = docs.select(_document_key(), "doc_id", struct("*").alias("row"))
        df = join_small_int_column(
            df, min_copies, "n", min_copies.agg(F.max("n")).first()[0] or 0
        )
        df = join_lookup(
            df, overrides.select("key", "copies"), "key", "left", width=lit(3)
        )
        return df.select(
            inline(array_repeat("row", coalesce("copies", "n").cast("int")))
        )


class SourceMixer:
    """Computes ``doc_id, source, text`` row sizes once, for mixing with any weights and budget.

    A row's size is its word count when split on ASCII whitespace; null and empty texts have size 0.
    Texts are never truncated. A null source is treated as a regular source. Rows with the same
    ``doc_id`` and ``source``, including nulls, form one document and are sampled together. Other
    columns are ignored regardless of name, and empty input yields an empty mix.
    """

    def __init__(self, docs: DataFrame):
        df = docs.select(_document_key(), _queue_key(), "doc_id", "source", "text")
        self._rows = stage(annotate_texts(df, "size bigint", lambda: _count_words))
        agg_exprs = F.sum("size").alias("source_size"), count("*").alias("n_rows")
        self._queues = stage(self._rows.groupBy("queue", "source").agg(*agg_exprs))
        self.total_size: int = self._queues.agg(F.sum("source_size")).first()[0] or 0

    @property
    def sources(self) -> DataFrame:
        """The total word count of each source, as ``source, source_size``."""
        return self._queues.select("source", "source_size")

    def mix(
        self, weights: DataFrame, budget: float, max_epochs: int = 1, seed: int = 0
    ) -> Mix:
        """Sample up to ``budget`` words according to the ``source, weight`` rows in ``weights``.

        Each document is sampled at most ``max_epochs`` times. Multiple weights for a source are
        summed, and sources without a positive weight are excluded. Ties in finish time are broken
        by source, then by queue position. The result depends on the seed, but not on row order or
        partitioning.
        """
        require(
            budget >= 0 and max_epochs > 0, "the budget and the epochs must be positive"
        )
        weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
        weights = weights.groupBy(_queue_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        queues = self._queues.join(weights, "queue")
        queues = queues.withColumn("supply", col("source_size") * max_epochs)
        queues = queues.withColumn("runs_out", col("supply") / col("weight"))
        sum_cols = {"supply_before": "supply", "weight_before": "weight"}
        queues = stage(with_prefix_sums(queues, ["runs_out", "queue"], **sum_cols))

        schedule = self._schedule(queues, budget, max_epochs, seed)
        copies = schedule.groupBy("key").agg(count("*").alias("copies"))
        target = least(
            "supply", col("weight") * _find_virtual_finish_time(queues, budget)
        )
        targets = self._queues.join(
            queues.select("queue", target.alias("target")), "queue", "left"
        )
        df = self._rows.join(copies, "key", "left")
        df = lookup_join(df, stage(targets.drop("source")), "queue", count="n_rows")
        documents = df.select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )
        return Mix(
            documents.fillna(0, ["target", "copies"]),
            schedule.select("doc_id", "source", "size", "epoch", "finish", "start"),
        )

    def _schedule(
        self, queues: DataFrame, budget: float, max_epochs: int, seed: int
    ) -> DataFrame:
        documents = self._rows.groupBy("key", "queue", "doc_id", "source")
        documents = documents.agg(F.sum("size").alias("size"))
        queue_stats = queues.select(
            "queue", "weight", "runs_out", "supply_before", "n_rows"
        )
        copies = lookup_join(
            documents, queue_stats, "queue", "inner", count="n_rows"
        ).drop("n_rows")
        copies = copies.withColumn(
            "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
        )
        copies = copies.withColumn("draw", random_key(seed, "mix", "key", "epoch"))
        # Range-partition across all queues, so a huge source spans many tasks instead of one.
        queue_order = ["queue", "epoch", "draw"]
        copies = with_prefix_sums(copies, ["runs_out", *queue_order], queued="size")
        cumulative_size = col("queued") - col("supply_before") + col("size")
        finish_time = (cumulative_size / col("weight")).alias("finish")
        copies = copies.select(
            "key", "doc_id", "source", "size", *queue_order, finish_time
        )
        merged = with_prefix_sums(
            copies, ["finish", "source", *queue_order], start="size"
        )
        return merged.filter(col("start") + col("size") <= budget)


def _find_virtual_finish_time(queues: DataFrame, budget: float) -> float:
    """Return the virtual time at which all queues combined would have served exactly the budget.

    For each queue, assuming that only the preceding queues are exhausted gives a lower bound on
    that time. One of these bounds is exact, so the result is their maximum.
    """
    total_weight = queues.agg(F.sum("weight")).first()[0] or 0.0
    times = try_divide(
        budget - col("supply_before"), total_weight - col("weight_before")
    )
    return queues.agg(F.max(times)).first()[0] or 0.0


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    return [Words.of(texts).counts]


def _queue_key() -> Column:
    return xxhash64("source", isnull("source")).alias("queue")


def _document_key() -> Column:
    """Build a null-safe join key: structs compare equal even when their fields are null."""
    return struct(_queue_key(), "doc_id").alias("key")

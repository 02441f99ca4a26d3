"""Train a log-bilinear model for one epoch, in blocks that are independent of input partitioning.

Each text chunk has a random shuffle key (``lot``) below the corpus token count, and a block is a
range of those keys. All blocks in a phase start from the same broadcast weights and train in
parallel. Each phase covers four times as much text as the previous one, so weights are merged most
often while they change fastest, and the number of phases is logarithmic. The blocks' weight deltas
are summed per shard by tree aggregation with bounded fan-in, and only the sum reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tastemill.llm.batches import map_texts, sizes_to_offsets
from tastemill.llm.log_bilinear import LogBilinear, Weights
from tastemill.sources.storage import short_lived_scratch, short_lived_shuffles, stage

_PHASE_GROWTH = 4
_SHARD_ROWS = 4096
_MERGE_FAN_IN = 32
_DELTAS_SCHEMA = "shard bigint, block bigint, moves binary"


class TrainingPhase(NamedTuple):
    """The shuffle key range ``[first, end)``, split into ``n_blocks`` equal blocks."""

    first: int
    end: int
    n_blocks: int


def plan_phases(n_tokens: int, block_tokens: int) -> Iterator[TrainingPhase]:
    """Yield phases that cover all shuffle keys, with at most ``block_tokens`` keys per block."""
    start = 0
    while start < n_tokens:
        end = min(n_tokens, start * _PHASE_GROWTH or math.ceil(block_tokens / 2))
        yield TrainingPhase(start, end, math.ceil((end - start) / block_tokens))
        start = end


def train(
    chunks: DataFrame,
    n_tokens: int,
    weights: Weights,
    masses: np.ndarray,
    context: int,
    block_tokens: int,
    seed: int,
) -> Weights:
    """Train for one epoch on ``lot, slots`` rows and return the updated weights.

    ``slots`` holds packed int32 ids. The first ``context`` are inputs only and are not predicted.
    """
    spark = chunks.sparkSession
    with short_lived_scratch(), short_lived_shuffles(spark):
        # Sort the files so that each phase can skip the pages outside its key range.
        chunks = stage(chunks.sortWithinPartitions("lot"))
        for phase in plan_phases(n_tokens, block_tokens):
            model_bc = spark.sparkContext.broadcast((weights, masses))

            def train_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                base_weights, priors = model_bc.value
                rows = (
                    row for batch in batches for row in zip(*batch.to_pydict().values())
                )
                for block, block_rows in groupby(rows, itemgetter(0)):
                    model = LogBilinear(base_weights.copy(), priors, context)
                    n_seen = phase.first
                    rng = np.random.default_rng([seed, phase.first, block])
                    for sequence in _concat_sequences(
                        map(itemgetter(1), block_rows), context, block_tokens
                    ):
                        model.learn(sequence, n_seen, rng)
                        n_seen += len(sequence)
                    yield from _shards(block, base_weights.moves_to(model.weights))

            deltas = map_texts(_blocks(chunks, phase), train_partition, _DELTAS_SCHEMA)
            total_delta = _sum_deltas(deltas, phase.n_blocks)
            model_bc.destroy()
            if len(total_delta):
                weights = weights.after(total_delta.reshape(len(weights.squares), -1))
    return weights


def _blocks(chunks: DataFrame, phase: TrainingPhase) -> DataFrame:
    """Return ``block, slots``, one block per partition, sorted so retries are deterministic."""
    block_width = math.ceil((phase.end - phase.first) / phase.n_blocks)
    phase_df = chunks.filter(col("lot").between(phase.first, phase.end - 1))
    phase_df = phase_df.withColumn(
        "block", expr(f"int((lot - {phase.first}) DIV {block_width})")
    )
    partitioned = phase_df.repartitionById(phase.n_blocks, "block")
    return partitioned.sortWithinPartitions("lot", "slots").select("block", "slots")


def _concat_sequences(
    chunks: Iterator[bytes], context: int, block_tokens: int
) -> Iterator[np.ndarray]:
    """Concatenate a block's chunks, in bounded batches if duplicate rows make it oversized."""
    while True:
        buffer, remaining = [], 2 * block_tokens
        while remaining > 0 and (chunk := next(chunks, None)):
            buffer.append(np.frombuffer(chunk, np.int32))
            remaining -= len(buffer[-1])
        if not buffer:
            return
        sequence = np.concatenate(buffer)
        context_idx = sizes_to_offsets([len(chunk) for chunk in buffer])[
            :-1, None
        ] + np.arange(context)
        sequence[context_idx] = np.minimum(
            sequence[context_idx], ~sequence[context_idx]
        )
        yield sequence


def _shards(block: int, deltas: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(deltas), _SHARD_ROWS):
        packed = deltas[start : start + _SHARD_ROWS].tobytes()
        yield pa.record_batch({"shard": [start], "block": [block], "moves": [packed]})


def _sum_deltas(deltas: DataFrame, n_blocks: int) -> np.ndarray:
    """Sum the deltas of all blocks into a flat array, which is empty if there are no blocks."""
    while n_blocks > 1:
        groups = deltas.withColumn("group", expr(f"block DIV {_MERGE_FAN_IN}"))
        deltas = groups.groupBy("shard", "group").applyInArrow(
            _sum_delta_group, _DELTAS_SCHEMA
        )
        n_blocks = math.ceil(n_blocks / _MERGE_FAN_IN)
    shards = deltas.toArrow().sort_by("shard")["moves"]
    return np.frombuffer(b"".join(shards.to_pylist()), np.float32)


def _sum_delta_group(group: pa.Table) -> pa.Table:
    deltas = group.sort_by("block")["moves"]
    total = sum(np.frombuffer(delta.as_buffer(), np.float32) for delta in deltas)
    columns = [group["shard"][:1], group["group"][:1], [total.tobytes()]]
    return pa.table(columns, ["shard", "block", "moves"])

"""Spark jobs for training that keep rows and block-local vectors in their partitions.

A *block group* is the set of blocks that one task trains, each independently of the others. Their
rows, and the *local* vectors that only one block uses, stay cached in the group's partition across
rounds. Only shared state rows are shuffled: one replica to each group that uses them, and one
summed update back to the *shard* that merges them. Like ALS, this uses RDDs, because a DataFrame
loses its partitioning in a Python function and would be fully shuffled in every round.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tastemill.functions.arrow import to_array
from tastemill.functions.draws import random_key_array
from tastemill.models.block_tasks import (
    ITEM,
    N_METRIC_COUNTERS,
    STATE_ARROW_SCHEMA,
    STATE_SCHEMA,
    BlockTasks,
    StateUpdates,
)
from tastemill.models.schedule import TrainingRound
from tastemill.operators.blocks import get_block_rows

_MAX_BLOCKS_PER_GROUP = 16
# Blocks that train in lockstep are all unpacked in memory at once.
_MAX_LOCKSTEP_BLOCKS = 12
# This bounds how many versions of the local vectors are cached at once.
_ROUNDS_PER_JOB = 3
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK

# Message kinds. A block has its packed rows (_ROWS) and local vectors (_OWN), and a group has
# replicas of shared rows (_COPIES). The originals are relayed through one group (_RELAYED) and
# reach their shard (_ORIGINALS) together with the updates (_MOVES).
_ROWS, _OWN, _COPIES, _RELAYED, _ORIGINALS, _MOVES = range(6)

# A message batches many rows into one record: their kind, the id of their block, group or shard,
# and the payload. It uses none of this package's classes, as executors may be unable to import them.
_Message = tuple[int, int, pa.Table | tuple[np.ndarray, ...]]
_GroupMessages = Iterable[tuple[int, _Message]]


class BlockGroups:
    """Context manager that caches the packed blocks of ``n_users`` users, partitioned by group.

    A group of several blocks holds at most about ``max_vectors`` vectors.
    """

    def __init__(
        self,
        tasks: BlockTasks,
        blocks: DataFrame,
        n_blocks: int,
        n_users: int,
        max_vectors: int,
    ):
        self.blocks = blocks
        spark = blocks.sparkSession
        n_keys = blocks.agg(F.sum(size("keys"))).first()[0] or 0
        n_cores = spark.sparkContext.defaultParallelism
        min_groups = max(n_blocks / _MAX_BLOCKS_PER_GROUP, n_keys / max_vectors)
        n_groups = min(n_blocks, n_cores * math.ceil(min_groups / n_cores))
        n_dense = 3 * tasks.network.n_weights // tasks.network.embedding_size
        n_shards = 1 + (n_keys - n_users + n_groups * n_dense) // (
            4 * get_block_rows(spark)
        )
        self._work = _BlockGroupTasks(tasks, n_blocks, n_groups, n_shards)
        self._rows = self._dealt(blocks, self._work.deal_blocks)

    def __enter__(self) -> BlockGroups:
        self._rows.persist(_STORAGE_LEVEL)
        return self

    def __exit__(self, *failure: object) -> None:
        _release_rdds([self._rows])

    @contextmanager
    def trained(
        self, state: DataFrame, rounds: list[TrainingRound]
    ) -> Iterator[DataFrame]:
        """Yield the state after training for these rounds.

        Store it before leaving the context, which releases its caches and shuffle files.
        """
        is_unused = f"part <= {ITEM} AND blocks IS NULL"
        group_tasks = self._work
        messages = self._dealt(
            state.filter(f"NOT ({is_unused})"), group_tasks.deal_state
        )
        round_rdds = []
        try:
            for training_round in rounds:
                if round_rdds and len(round_rdds) % _ROUNDS_PER_JOB == 0:
                    round_rdds[-1].count()
                    for stale_rdd in round_rdds[-1 - _ROUNDS_PER_JOB : -1]:
                        stale_rdd.unpersist()
                results = self._with_rows(messages).mapPartitions(
                    partial(group_tasks.train, training_round), True
                )
                round_rdds.append(results.persist(_STORAGE_LEVEL))
                shards = results.mapPartitions(_route_to_shards).partitionBy(
                    group_tasks.n_shards
                )
                merged = shards.mapPartitions(group_tasks.merge)
                messages = results.union(
                    merged.flatMap(group_tasks.deal_state).partitionBy(
                        group_tasks.n_crews
                    )
                )
            tables = results.mapPartitions(_extract_local_vectors).union(merged)
            yield _to_state_df(state, tables).union(state.filter(is_unused))
        finally:
            _release_rdds(round_rdds)

    def measure(self, state: DataFrame) -> np.ndarray:
        """Compute the metric counters for the weights in ``state``, without training."""
        used_state = state.filter(f"part > {ITEM} OR blocks IS NOT NULL")
        messages = self._dealt(used_state, self._work.deal_state)
        counters = self._with_rows(messages).mapPartitions(self._work.measure).collect()
        _release_rdds([messages])
        return np.sum(counters, axis=0)

    def _dealt(self, df: DataFrame, route: Callable[[pa.Table], _GroupMessages]) -> RDD:
        def serialize_messages(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                for message in route(pa.Table.from_batches([batch])):
                    yield pa.record_batch({"parcel": [pickle.dumps(message)]})

        messages = df.mapInArrow(serialize_messages, "parcel binary").rdd.map(
            lambda row: pickle.loads(row[0])
        )
        return messages.partitionBy(self._work.n_crews)

    def _with_rows(self, messages: RDD) -> RDD:
        """Union with the cached block rows. Both RDDs are co-partitioned, so neither is shuffled."""
        return messages.union(self._rows).partitionBy(self._work.n_crews)


@dataclass(frozen=True)
class _BlockGroupTasks:
    """Functions that run on the executors. Each partition is one block group or one shard."""

    tasks: BlockTasks
    n_blocks: int
    n_crews: int
    n_shards: int

    def deal_blocks(self, blocks: pa.Table) -> _GroupMessages:
        for block_id, indices in _groups(to_array(blocks["block"])):
            yield block_id % self.n_crews, (_ROWS, block_id, blocks.take(indices))

    def deal_state(self, state: pa.Table) -> _GroupMessages:
        """Route state rows to the groups of their blocks, or to all groups if they list none."""
        state = state.cast(STATE_ARROW_SCHEMA)
        block_counts = to_array(pc.list_value_length(state["blocks"]).fill_null(0))
        is_local = block_counts == 1
        local = state.filter(is_local)
        shared = state.filter(~is_local)
        block_counts = block_counts[~is_local]
        for block_id, indices in _groups(to_array(pc.list_flatten(local["blocks"]))):
            yield block_id % self.n_crews, (_OWN, block_id, local.take(indices))
        for shard_id, indices in _groups(self._shards(to_array(shared["id"]))):
            yield shard_id % self.n_crews, (_RELAYED, shard_id, shared.take(indices))
        global_rows = np.flatnonzero(block_counts == 0)
        replicas = shared.drop_columns("blocks")
        rows = np.append(
            np.arange(len(shared)).repeat(block_counts),
            np.tile(global_rows, self.n_crews),
        )
        group_ids = to_array(pc.list_flatten(shared["blocks"])) % self.n_crews
        for group_id, indices in _groups(
            np.append(group_ids, np.arange(self.n_crews).repeat(len(global_rows)))
        ):
            yield group_id, (_COPIES, group_id, replicas.take(np.unique(rows[indices])))

    def train(
        self, training_round: TrainingRound, messages: _GroupMessages
    ) -> _GroupMessages:
        """Train one round, yielding updated local vectors and the shards' updates and originals."""
        for group_id, tables in _index_messages(messages).items():
            updates = StateUpdates.none(self.tasks.network.embedding_size)
            blocks = [*_blocks(group_id, tables)]
            n_subgroups = math.ceil(len(blocks) / _MAX_LOCKSTEP_BLOCKS)
            for subgroup in range(n_subgroups):
                block_ids, rows, local_states, states = zip(
                    *blocks[subgroup::n_subgroups]
                )
                updates_per_block = self.tasks.train(
                    training_round, self.n_blocks, rows, states
                )
                shared_updates = [updates]
                for block_id, local, block_updates in zip(
                    block_ids, local_states, updates_per_block
                ):
                    is_local = block_updates.are_for(local)
                    yield group_id, (
                        _OWN,
                        block_id,
                        self.tasks.merge(local, block_updates.take(is_local)),
                    )
                    shared_updates.append(block_updates.take(~is_local))
                updates = StateUpdates.total(shared_updates)
            for shard_id, indices in _groups(self._shards(updates.keys[1])):
                yield group_id, (_MOVES, shard_id, tuple(updates.take(indices)))
            for shard_id, originals in tables[_RELAYED].items():
                yield group_id, (_ORIGINALS, shard_id, originals)

    def merge(
        self, messages: Iterable[tuple[int, tuple[int, _Message]]]
    ) -> Iterator[pa.Table]:
        """Apply all updates to a shard's rows, summing them in order of group id."""
        payloads = defaultdict(list)
        for _, (_, (kind, _, payload)) in sorted(
            messages, key=lambda entry: entry[1][0]
        ):
            payloads[kind].append(StateUpdates(*payload) if kind == _MOVES else payload)
        if payloads:
            updates = StateUpdates.total(
                [
                    StateUpdates.none(self.tasks.network.embedding_size),
                    *payloads[_MOVES],
                ]
            )
            yield self.tasks.merge(pa.concat_tables(payloads[_ORIGINALS]), updates)

    def measure(self, messages: _GroupMessages) -> Iterator[np.ndarray]:
        counters = np.zeros(N_METRIC_COUNTERS)
        for group_id, tables in _index_messages(messages).items():
            for _, rows, _, state in _blocks(group_id, tables):
                counters += self.tasks.measure(rows, state)
        yield counters

    def _shards(self, ids: np.ndarray) -> np.ndarray:
        return random_key_array(0, "shard", ids) % self.n_shards


def _index_messages(
    messages: _GroupMessages,
) -> dict[int, dict[int, dict[int, pa.Table]]]:
    """Concatenate the tables addressed to groups, indexed by group id, kind and target id."""
    payloads = defaultdict(list)
    tables = defaultdict(lambda: defaultdict(dict))
    for group_id, (kind, target_id, payload) in messages:
        if kind not in (_ORIGINALS, _MOVES):
            payloads[group_id, kind, target_id].append(payload)
    for group_id, kind, target_id in sorted(payloads):
        tables[group_id][kind][target_id] = pa.concat_tables(
            payloads[group_id, kind, target_id]
        )
    return tables


def _blocks(
    group_id: int, tables: dict[int, dict[int, pa.Table]]
) -> Iterator[tuple[int, pa.Table, pa.Table, pa.Table]]:
    """Yield each block's id, packed rows, local state, and combined local and shared state."""
    for block_id, rows in tables[_ROWS].items():
        local = tables[_OWN].get(block_id, STATE_ARROW_SCHEMA.empty_table())
        yield block_id, rows, local, pa.concat_tables(
            [local.drop_columns("blocks"), tables[_COPIES][group_id]]
        )


def _route_to_shards(
    results: _GroupMessages,
) -> Iterator[tuple[int, tuple[int, _Message]]]:
    return (
        (message[1], (group_id, message))
        for group_id, message in results
        if message[0] != _OWN
    )


def _extract_local_vectors(results: _GroupMessages) -> Iterator[pa.Table]:
    return (payload for _, (kind, _, payload) in results if kind == _OWN)


def _to_state_df(reference_df: DataFrame, tables: RDD) -> DataFrame:
    def deserialize_tables(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in batch["rows"]:
                yield from pickle.loads(table.as_buffer()).to_batches()

    serialized = tables.map(lambda table: (pickle.dumps(table),))
    df = reference_df.sparkSession.createDataFrame(serialized, "rows binary")
    return df.mapInArrow(deserialize_tables, STATE_SCHEMA)


def _groups(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value with the indices at which it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def _release_rdds(rdds: list[RDD]) -> None:
    """Drop the caches and shuffle files of these RDDs."""
    # Cleanup traverses every path through the lineage, stopping at RDDs that are marked as cached.
    for rdd in rdds:
        rdd.persist(_STORAGE_LEVEL).cleanShuffleDependencies()
    for rdd in rdds:
        rdd.unpersist()

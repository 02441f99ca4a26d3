"""Distributed training with local mini-batch updates, merged after a bounded number of steps.

Rows are partitioned once, by user, into blocks of bounded size, so most user vectors are trained in
a single block. The state is a table with one row per vector, which also lists the blocks that use
it. In each round of an epoch, a block receives only those vectors and the dense layers, and trains
on the next slice of its rows (local SGD; Stich, 2019). The blocks' updates are then merged by key.
The rows, and vectors used by only one block, stay in place between rounds (see ``crews``), and
every epoch ends by writing a new state to shared storage. Embedding tables are never collected to
the driver, and completed epochs are not recomputed after a restart or executor loss.

Averaging the updates would slow learning for a rare item by a factor of the block count, while
summing them would overshoot for a popular one. Each update is therefore first extrapolated to its
estimated convergence point, using ``estimate_convergence_fraction``. The merged vector then moves
towards the mean of these points by the fraction that one pass over all rows would have covered.
Dense layers are averaged, weighted by row count. For them, n blocks act like a batch n times as
large, so their learning rate is scaled by sqrt(n), the rule for Adam (Malladi et al., 2022).
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    xxhash64,
)

from tastemill.config import ENTITIES, SEED, RunParams, require
from tastemill.functions.arrow import to_array
from tastemill.functions.draws import random_int_below
from tastemill.functions.vectors import pack_vector, unpack_vector
from tastemill.models.block_tasks import (
    BLOCK_SCHEMA,
    DENSE,
    ITEM,
    N_METRIC_COUNTERS,
    ROLES,
    STATE_SCHEMA,
    TALLY,
    USER,
    BlockTasks,
)
from tastemill.models.crews import BlockGroups
from tastemill.models.model import EmbeddingModel, with_meta_features
from tastemill.models.network import INITIAL_ENERGY, Network
from tastemill.models.schedule import TrainingRound, MergeSchedule, count_blocks
from tastemill.operators.blocks import get_block_rows, group_round_robin, hash_bucket
from tastemill.operators.features import PAIR_COLUMNS
from tastemill.operators.joins import lookup_join, sized
from tastemill.operators.parcels import serialize_by_bucket, opened
from tastemill.operators.sampling import with_draw_keys
from tastemill.operators.scaling import QuantileScalerModel
from tastemill.session import run_concurrently
from tastemill.sources import storage
from tastemill.sources.tables import require_columns, create_small_df

MAX_BLOCK_ROWS = 500_000
HISTORY_SCHEMA = "epoch int, role string, n_rows bigint, loss double, accuracy double"

# A task that trains several blocks holds at most this many times ``get_block_rows`` vectors.
_VECTOR_BLOCKS_PER_GROUP = 8
# Limits lineage depth and the number of shuffle files that the lineage retains.
_ROUNDS_PER_CHECKPOINT = 16
_PART_BY_ENTITY = dict(zip(ENTITIES, (USER, ITEM)))
_COUNT_CONDITIONS = {
    "n": "true",
    "n_liked": "is_fit AND label = 1",
    "n_disliked": "is_fit AND label = 0",
}


class TrainingDivergedError(FloatingPointError):
    """Raised when training produces non-finite weights or losses."""


class EmbeddingTrainer(Estimator):
    """Fits an ``EmbeddingModel`` to ``user_id, item_id, label`` rows using binary cross-entropy.

    If a ``role`` column is present, only 'fit' rows are used for training, 'validation' rows are
    also evaluated, and others are ignored. Rows from ``assign_roles`` already have a random ``draw``
    key, which saves a shuffle. A hybrid model requires a ``scaler`` for its count columns.

    ``start_from`` supplies the initial weights. Refitting with the same ``state_folder``, data and
    settings resumes after the last completed epoch; a fit deletes each state it wrote once the next
    is committed. The weights depend on the data, the seed, the ``schedule`` and ``n_blocks``, which
    by default is derived from ``max_block_rows``. The cluster only affects the order of some
    double-precision sums. Numeric overflow raises ``TrainingDivergedError``.
    """

    def __init__(
        self,
        run: RunParams,
        scaler: QuantileScalerModel | None = None,
        start_from: EmbeddingModel | None = None,
        state_folder: str | None = None,
        max_block_rows: int = MAX_BLOCK_ROWS,
        n_blocks: int | None = None,
        seed: int = SEED,
        schedule: MergeSchedule = MergeSchedule(),
    ):
        super().__init__()
        is_hybrid = run.model_type == "hybrid"
        require(scaler is not None or not is_hybrid, "a hybrid model needs a scaler")
        self.epochs = run.epochs
        self.scaler = scaler if is_hybrid else None
        self.counts = scaler.columns if is_hybrid else []
        self.network = Network(run.model_type, run.embedding_size, len(self.counts))
        if start_from:
            require(
                start_from.network == self.network,
                f"start_from is not a {self.network}",
            )
        self.tasks = BlockTasks(self.network, run.batch_size, seed)
        self.start_from = start_from
        self.state_folder = state_folder
        self.max_block_rows = max_block_rows
        self.n_blocks = n_blocks
        self.seed = seed
        self.schedule = schedule

    def fit_with_state(
        self, dataset: DataFrame
    ) -> tuple[EmbeddingModel, storage.ManagedFolder | None]:
        """Fit the model and return it with the final state folder, if this call wrote that folder.

        The model reads from that folder, so remove it only after saving the weights elsewhere.
        """
        with storage.short_lived_files(dataset.sparkSession):
            return self._fit_stored(dataset)

    def _fit(self, dataset: DataFrame) -> EmbeddingModel:
        return self.fit_with_state(dataset)[0]

    def _fit_stored(
        self, dataset: DataFrame
    ) -> tuple[EmbeddingModel, storage.ManagedFolder | None]:
        """Fit a model that depends only on the persisted state of its last epoch."""
        spark = dataset.sparkSession
        training_df = self._training_rows(dataset)
        count_exprs = [
            expr(f"count_if({condition}) AS {name}")
            for name, condition in _COUNT_CONDITIONS.items()
        ]
        (n_rows, n_liked, n_disliked, checksum), user_counts = run_concurrently(
            spark,
            training_df.agg(
                *count_exprs, bit_xor(xxhash64(*training_df.columns))
            ).first,
            lambda: storage.stage(
                training_df.groupBy("user_id").agg(count("*").alias("n"))
            ),
        )
        n_blocks = self.n_blocks or count_blocks(n_rows, self.max_block_rows)
        root = self.state_folder or storage.new_scratch_path(spark, "training")
        folder = f"{root}/{self._digest(n_blocks, n_rows, checksum)}"
        blocks = self._pack(training_df, user_counts, n_rows, n_blocks)
        # A single block needs no intermediate merges.
        n_steps = (
            (n_liked + n_disliked) / (n_blocks * self.tasks.batch_size)
            if n_blocks > 1
            else 0
        )
        log_odds = math.log((n_liked + 1) / (n_disliked + 1))
        history_paths = [
            _history_path(folder, epoch) for epoch in range(1, self.epochs + 1)
        ]
        max_vectors = _VECTOR_BLOCKS_PER_GROUP * get_block_rows(spark)
        with BlockGroups(
            self.tasks, blocks, n_blocks, user_counts.count(), max_vectors
        ) as block_groups:
            state, written_folder = self._train(block_groups, folder, n_steps, log_odds)
            # Each epoch evaluates its starting weights, so only the last needs a separate pass.
            if storage.read_json(spark, history_paths[-1]) is None:
                metrics = _compute_epoch_metrics(
                    block_groups.measure(state.table), self.epochs
                )
                storage.write_json(spark, history_paths[-1], metrics)
        history = [
            row for path in history_paths for row in storage.read_json(spark, path)
        ]
        history = create_small_df(spark, HISTORY_SCHEMA, history)
        layers = self.network.layers(state.dense[0])
        return (
            EmbeddingModel(self.network, state.factors(), layers, self.scaler, history),
            written_folder,
        )

    def _train(
        self, block_groups: BlockGroups, folder: str, n_steps: float, log_odds: float
    ) -> tuple[_TrainingState, storage.ManagedFolder | None]:
        """Resume from the latest state in ``folder``; return the final state and its folder if new."""
        spark = block_groups.blocks.sparkSession
        committed = storage.list_committed_tables(spark, folder)
        latest_epoch = max(
            (e for e in range(self.epochs + 1) if f"epoch-{e}" in committed), default=0
        )
        state = previous_folder = None
        for epoch in range(latest_epoch, self.epochs + 1):
            name, written_folder = f"epoch-{epoch}", None
            if name not in committed:
                if epoch:
                    rounds = self.schedule.legs(epoch, n_steps)
                    written_folder = _write_epoch_state(
                        block_groups, state.table, rounds, folder, name
                    )
                else:
                    initial_df = self._initial(block_groups.blocks, log_odds)
                    written_folder = storage.write_temporary_table(
                        initial_df, folder, name
                    )
            state_df = spark.read.schema(STATE_SCHEMA).parquet(
                storage.table_path(folder, name)
            )
            state = _TrainingState.load(state_df, self.tasks)
            if state.tallies[-1]:
                raise TrainingDivergedError(f"the weights overflowed in epoch {epoch}")
            if epoch > 1:
                metrics = _compute_epoch_metrics(state.tallies, epoch - 1)
                storage.write_json(spark, _history_path(folder, epoch - 1), metrics)
            if previous_folder:
                previous_folder.remove()
            previous_folder = written_folder
        return state, written_folder

    def _training_rows(self, df: DataFrame) -> DataFrame:
        required_columns = [*PAIR_COLUMNS, "label", *self.counts]
        require_columns(df, required_columns, "the training set")
        if "role" not in df.columns:
            df = df.withColumn("role", lit("fit"))
        df = df.filter(col("role").isin(*ROLES))
        if "draw" not in df.columns:
            df = storage.stage(
                with_draw_keys(
                    df.select(*required_columns, "role"), self.seed, "training"
                )
            )
        return df.selectExpr(*required_columns, "draw", "role = 'fit' AS is_fit")

    def _digest(self, *dataset_stats: int) -> str:
        """Fingerprint all inputs that affect the state, so an unrelated run is never resumed."""
        knots = [self.scaler.knots[column].tolist() for column in self.counts]
        initial_artifacts = (
            self.start_from.artifacts() if self.start_from and self.state_folder else {}
        )
        checksums = [
            df.selectExpr("bit_xor(xxhash64(*))").first()[0]
            for df in initial_artifacts.values()
        ]
        identity = repr((self.tasks, self.schedule, dataset_stats, knots, checksums))
        return hashlib.sha256(identity.encode()).hexdigest()[:16]

    def _pack(
        self, df: DataFrame, user_counts: DataFrame, n_rows: int, n_blocks: int
    ) -> DataFrame:
        """Pack the data into one row per block, salting users who exceed an eighth of a block."""
        n_salts = ceil(col("n") / max(1, n_rows // (8 * n_blocks))).alias("n_pieces")
        hot_users = sized(user_counts.select("user_id", n_salts).filter("n_pieces > 1"))
        df = lookup_join(df, hot_users, "user_id")
        salt = random_int_below(
            coalesce("n_pieces", lit(1)), self.seed, "piece", "draw"
        )
        block = (
            ((hash_bucket(n_blocks, "user_id") + salt) % n_blocks)
            .cast("int")
            .alias("block")
        )
        df = with_meta_features(df, self.scaler).select(
            block, *PAIR_COLUMNS, "label", "meta", "is_fit", "draw"
        )
        tasks = self.tasks
        grouped = group_round_robin(
            serialize_by_bucket(df, col("block")), "bucket", n_blocks
        )

        def pack_block(payloads: pa.Table) -> pa.Table:
            return tasks.pack(
                pa.concat_tables(map(opened, payloads["parcel"])).combine_chunks()
            )

        return storage.checkpoint(grouped.applyInArrow(pack_block, BLOCK_SCHEMA))

    def _initial(self, blocks: DataFrame, log_odds: float) -> DataFrame:
        dense = np.zeros((3, self.network.n_weights), np.float32)
        dense[0] = self.network.initial_weights(
            np.random.default_rng(self.seed), log_odds
        )
        keys_df = (
            blocks.select("block", inline("keys"))
            .groupBy("part", "id")
            .agg(
                collect_list("block").alias("blocks"), bool_or("is_fit").alias("is_fit")
            )
        )
        init_vectors = self.tasks.initial_vectors
        vector = arrow_udf(lambda parts, ids: init_vectors(parts, ids), "binary")(
            "part", "id"
        )
        if self.start_from:
            for matrix, layer in zip(
                self.network.matrices(dense[0]), self.start_from.layers
            ):
                matrix[:] = np.vstack(layer)
            users, items = (
                self.start_from.factors[entity].select(
                    lit(part), f"{entity}_id", pack_vector("vec")
                )
                for entity, part in _PART_BY_ENTITY.items()
            )
            keys_df = keys_df.join(
                users.union(items).toDF("part", "id", "vec"), ["part", "id"], "full"
            )
            keys_df = keys_df.filter("is_fit OR vec IS NOT NULL")
            vector = coalesce("vec", vector)
        else:
            keys_df = keys_df.filter("is_fit")
        dense_shards = enumerate(self.tasks.cut_dense(dense))
        shared_rows = [
            (DENSE, index, shard.tobytes(), 0.0, None) for index, shard in dense_shards
        ]
        shared_rows += [
            (TALLY, index, None, 0.0, None) for index in range(N_METRIC_COUNTERS)
        ]
        shared_rows = create_small_df(
            keys_df.sparkSession, STATE_SCHEMA, shared_rows
        ).coalesce(1)
        return shared_rows.union(
            keys_df.select("part", "id", vector, lit(INITIAL_ENERGY), "blocks")
        )


@dataclass(frozen=True)
class _TrainingState:
    """A persisted state table, with its dense weights and metric counters collected to the driver."""

    table: DataFrame
    width: int
    dense: np.ndarray
    tallies: np.ndarray

    @classmethod
    def load(cls, state_df: DataFrame, tasks: BlockTasks) -> _TrainingState:
        shared_rows = state_df.filter(f"part >= {DENSE}").toArrow().sort_by("id")
        counters = to_array(shared_rows["energy"])[
            to_array(shared_rows["part"]) == TALLY
        ]
        return cls(
            state_df,
            tasks.network.embedding_size,
            tasks.join_dense(shared_rows),
            counters,
        )

    def factors(self) -> dict[str, DataFrame]:
        vectors = self.table.withColumn("vec", unpack_vector("vec", self.width))
        return {
            entity: vectors.filter(f"part = {part}").selectExpr(
                f"id AS {entity}_id", "vec"
            )
            for entity, part in _PART_BY_ENTITY.items()
        }


def _write_epoch_state(
    block_groups: BlockGroups,
    state_df: DataFrame,
    rounds: list[TrainingRound],
    folder: str,
    name: str,
) -> storage.ManagedFolder:
    """Reset the metric counters, run the training rounds and write the resulting state."""
    state_df = state_df.withColumn("energy", expr(f"if(part = {TALLY}, 0, energy)"))
    with storage.short_lived_scratch():
        while len(rounds) > _ROUNDS_PER_CHECKPOINT:
            with block_groups.trained(
                state_df, rounds[:_ROUNDS_PER_CHECKPOINT]
            ) as trained_df:
                state_df, rounds = (
                    storage.stage(trained_df),
                    rounds[_ROUNDS_PER_CHECKPOINT:],
                )
        with block_groups.trained(state_df, rounds) as trained_df:
            return storage.write_temporary_table(trained_df, folder, name)


def _compute_epoch_metrics(counters: np.ndarray, epoch: int) -> list[tuple]:
    if not np.isfinite(counters).all():
        raise TrainingDivergedError(f"the loss after epoch {epoch} is not finite")
    return [
        (epoch, role, int(n), loss / n if n else None, n_correct / n if n else None)
        for role, (n, loss, n_correct) in zip(
            ROLES, counters[:-1].reshape(len(ROLES), 3)
        )
    ]


def _history_path(folder: str, epoch: int) -> str:
    return f"{folder}/history-{epoch}.json"

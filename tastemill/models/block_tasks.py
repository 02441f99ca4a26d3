"""Task-level training operations: pack, train on and evaluate a block, and merge state updates."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastemill.functions.arrow import from_bytes, to_array, to_bytes, to_matrix
from tastemill.functions.draws import RANDOM_BITS, random_key_array
from tastemill.functions.scores import SCORE_CLIP
from tastemill.models import network as nn
from tastemill.models.schedule import TrainingRound

ROLES = ("fit", "validation")

# Values of the training state's ``part`` column. The dense weights and their moments are split into
# rows of the embedding size, so that they are stored and merged like the embeddings. TALLY rows are
# metric counters: the row count, summed loss and correct predictions of each role, carried in an
# update's ``gain`` and accumulated in the state's ``energy``. The last counter is the number of
# passes that ended with non-finite weights.
USER, ITEM, DENSE, TALLY = range(4)
N_METRIC_COUNTERS = 3 * len(ROLES) + 1

BLOCK_SCHEMA = (
    "block int, keys array<struct<part: int, id: bigint, is_fit: boolean>>, rows binary"
)
STATE_SCHEMA = "part int, id bigint, vec binary, energy double, blocks array<int>"
STATE_ARROW_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "id": pa.int64(),
        "vec": pa.binary(),
        "energy": pa.float64(),
        "blocks": pa.list_(pa.int32()),
    }
)


class StateUpdates(NamedTuple):
    """Weighted updates from blocks to state rows. ``keys`` stacks those rows' parts and ids.

    ``gain`` is the update's weight: the increase in the vector's Adagrad accumulator or, for dense
    weights, the number of rows trained on. ``pull`` is that weight times the delta from the vector
    to its target. It uses double precision, so that differences due to summation order vanish when
    the weights are rounded.
    """

    keys: np.ndarray
    pull: np.ndarray
    gain: np.ndarray

    @classmethod
    def none(cls, width: int) -> StateUpdates:
        """Return an empty set of updates for vectors of size ``width``."""
        return cls(np.empty((2, 0), np.int64), np.empty((0, width)), np.empty(0))

    @classmethod
    def total(cls, batches: Sequence[StateUpdates]) -> StateUpdates:
        """Sum the updates by key, in the given order. Keys must be unique within each batch."""
        keys = np.hstack([updates.keys for updates in batches])
        keys = keys[:, np.lexsort(keys[::-1])]
        keys = keys[:, np.diff(keys, prepend=-1).any(axis=0)]
        pull = np.zeros((keys.shape[1], batches[0].pull.shape[1]))
        gain = np.zeros(keys.shape[1])
        indices = _find_key_indices(
            np.hstack([updates.keys for updates in batches]), keys
        )
        ends = np.cumsum([len(updates.gain) for updates in batches])
        for updates, rows in zip(batches, np.split(indices, ends)):
            pull[rows] += updates.pull
            gain[rows] += updates.gain
        return cls(keys, pull, gain)

    def take(self, selection: np.ndarray) -> StateUpdates:
        """Select updates by index array or boolean mask."""
        return StateUpdates(
            self.keys[:, selection], self.pull[selection], self.gain[selection]
        )

    def are_for(self, state: pa.Table) -> np.ndarray:
        """Return a mask of the updates whose key is in ``state``."""
        return _find_key_indices(self.keys, _keys(state)) >= 0


@dataclass(frozen=True)
class BlockTasks:
    """The block-level training operations for one model."""

    network: nn.Network
    batch_size: int
    seed: int

    def pack(self, rows: pa.Table) -> pa.Table:
        """Pack a block into one row: its distinct keys, and its rows with ids as key indices."""
        rows = rows.sort_by("draw")
        users, user_slots = np.unique(to_array(rows["user_id"]), return_inverse=True)
        items, item_slots = np.unique(to_array(rows["item_id"]), return_inverse=True)
        packed = np.zeros(len(rows), self._row_type)
        packed["slots"] = np.column_stack([user_slots, len(users) + item_slots])
        packed["meta"] = to_matrix(rows["meta"])
        packed["label"], packed["is_fit"] = to_array(rows["label"]), to_array(
            rows["is_fit"]
        )
        is_fit = np.zeros(len(users) + len(items), bool)
        is_fit[packed["slots"][packed["is_fit"]]] = True
        parts = np.repeat(np.int32([USER, ITEM]), [len(users), len(items)])
        keys = pa.record_batch(
            {"part": parts, "id": np.append(users, items), "is_fit": is_fit}
        )
        keys = pa.ListArray.from_arrays([0, len(keys)], keys.to_struct_array())
        return pa.table(
            {"block": rows["block"][:1], "keys": keys, "rows": [packed.tobytes()]}
        )

    def initial_vectors(self, parts: pa.Array, ids: pa.Array) -> pa.Array:
        """Return small uniform random vectors, determined by the seed and each row's key."""
        key = to_array(parts)[:, None], to_array(ids)[:, None], np.arange(self._width)
        uniform = random_key_array(self.seed, "initial vector", *key) / 2**RANDOM_BITS
        return to_bytes((2 * uniform - 1) * nn.INITIAL_SPREAD)

    def train(
        self,
        training_round: TrainingRound,
        n_blocks: int,
        blocks: Sequence[pa.Table],
        states: Sequence[pa.Table],
    ) -> Iterator[StateUpdates]:
        """Train for one round and return each block's updates.

        The first round of an epoch also computes the previous epoch's metric counters.
        """
        unpacked = list(map(self._unpack, blocks, states))
        passes = []
        for block, (rows, _, *weights) in zip(blocks, unpacked):
            copies = [values.copy() for values in weights]
            passes.append(
                self._pass(training_round, block["block"][0].as_py(), rows, *copies)
            )
        rate = min(nn.ADAM_RATE * math.sqrt(n_blocks), nn.MAX_ADAM_RATE)
        with np.errstate(over="ignore", invalid="ignore"):
            nn.train_passes(self.network, passes, self.batch_size, rate)
        return (
            self._moves_of(training_round, trained, *initial)
            for trained, initial in zip(passes, unpacked)
        )

    def measure(self, block: pa.Table, state: pa.Table) -> np.ndarray:
        """Compute the same metric counters as ``train``, without training."""
        rows, _, vectors, _, dense = self._unpack(block, state)
        return self._tallies(rows, vectors, dense[0])

    def merge(self, state: pa.Table, updates: StateUpdates) -> pa.Table:
        """Return the state rows with the updates applied. Each row may have at most one update."""
        rows = _find_key_indices(updates.keys, _keys(state))
        gain = updates.gain
        delta = (updates.pull / np.where(gain > 0, gain, 1)[:, None]).astype(np.float32)
        vectors = from_bytes(state["vec"], self._width).copy()
        accumulators = to_array(state["energy"]).copy()
        is_embedding = updates.keys[0] <= ITEM
        fraction = np.ones(len(rows))
        fraction[is_embedding] = estimate_convergence_fraction(
            accumulators[rows[is_embedding]], gain[is_embedding]
        )
        vectors[rows] += delta * fraction[:, None]
        accumulators[rows] += gain
        columns = [
            state["part"],
            state["id"],
            to_bytes(vectors),
            accumulators,
            state["blocks"],
        ]
        return pa.table(columns, schema=STATE_ARROW_SCHEMA).combine_chunks()

    def join_dense(self, state: pa.Table) -> np.ndarray:
        """Reassemble the rows split by ``cut_dense``. ``state`` must include all dense rows."""
        dense_rows = (
            state.select(["id", "vec"])
            .filter(to_array(state["part"]) == DENSE)
            .sort_by("id")
        )
        flat = from_bytes(dense_rows["vec"], self._width).ravel()
        return flat[: 3 * self.network.n_weights].reshape(3, -1)

    def cut_dense(self, dense: np.ndarray) -> np.ndarray:
        """Split the dense weights and their moments into zero-padded rows of the embedding size."""
        return np.pad(dense.ravel(), (0, -dense.size % self._width)).reshape(
            -1, self._width
        )

    @property
    def _width(self) -> int:
        return self.network.embedding_size

    @property
    def _row_type(self) -> np.dtype:
        numeric_fields = [
            ("slots", "<i4", (2,)),
            ("meta", "<f4", (self.network.n_meta,)),
        ]
        return np.dtype([*numeric_fields, ("label", "?"), ("is_fit", "?")], align=True)

    def _unpack(self, block: pa.Table, state: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the rows, the per-slot keys, vectors and accumulators, and the dense weights.

        Ids without state get zero vectors. The state may contain ids that the block does not use.
        """
        rows = np.frombuffer(block["rows"][0].as_buffer(), self._row_type)
        keys = _keys(pa.RecordBatch.from_struct_array(block["keys"][0].values))
        indices = _find_key_indices(keys, _keys(state))
        slots = np.flatnonzero(indices >= 0)
        n_slots = keys.shape[1]
        vectors = np.zeros((n_slots, self._width), np.float32)
        accumulators = np.ones(n_slots)
        vectors[slots] = from_bytes(state["vec"], self._width)[indices[slots]]
        accumulators[slots] = to_array(state["energy"])[indices[slots]]
        return rows, keys, vectors, accumulators, self.join_dense(state)

    def _pass(
        self,
        training_round: TrainingRound,
        block_id: int,
        rows: np.ndarray,
        vectors: np.ndarray,
        accumulators: np.ndarray,
        dense: np.ndarray,
    ) -> nn.TrainingPass:
        order = np.flatnonzero(rows["is_fit"])
        np.random.default_rng([self.seed, training_round.epoch, block_id]).shuffle(
            order
        )
        n_steps = math.ceil(len(order) / self.batch_size)
        start_step = round(training_round.start * n_steps)
        end_step = round(training_round.end * n_steps)
        rows = rows[order[start_step * self.batch_size : end_step * self.batch_size]]
        # Rounding errors in the merge can leave Adam's second moment slightly negative.
        dense[2] = np.maximum(dense[2], 0)
        rng = np.random.default_rng(
            [self.seed, training_round.epoch, block_id, start_step + 1]
        )
        return nn.TrainingPass(
            rows,
            vectors,
            accumulators,
            dense,
            (training_round.epoch - 1) * n_steps + start_step,
            rng,
        )

    def _moves_of(
        self,
        training_round: TrainingRound,
        trained: nn.TrainingPass,
        rows: np.ndarray,
        keys: np.ndarray,
        vectors: np.ndarray,
        accumulators: np.ndarray,
        dense: np.ndarray,
    ) -> StateUpdates:
        """Compute the updates from an unpacked block's weights to those of its finished pass."""
        counters = np.zeros(N_METRIC_COUNTERS)
        if training_round.epoch > 1 and not training_round.start:
            counters = self._tallies(rows, vectors, dense[0])
        if not all(
            np.isfinite(values).all()
            for values in (trained.vectors, trained.energy, trained.dense)
        ):
            counters[-1] = 1
            return self._tally_moves(counters)

        is_updated = trained.energy > accumulators
        gain = (trained.energy - accumulators)[is_updated]
        delta = (trained.vectors - vectors)[is_updated] / estimate_convergence_fraction(
            accumulators[is_updated], gain
        )[:, None]
        dense_deltas = self.cut_dense(trained.dense - dense)
        dense_updates = _build_state_updates(
            DENSE, np.arange(len(dense_deltas)), dense_deltas, len(trained.rows)
        )
        updates = (
            _build_state_updates(*keys[:, is_updated], delta, gain),
            dense_updates,
            self._tally_moves(counters),
        )
        keys, pulls, gains = zip(*updates)
        return StateUpdates(np.hstack(keys), np.vstack(pulls), np.hstack(gains))

    def _tallies(
        self, rows: np.ndarray, vectors: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        layers = self.network.layers(weights)
        outputs = np.empty(len(rows))
        for start in range(0, len(rows), nn.ROWS_PER_PASS):
            chunk = slice(start, start + nn.ROWS_PER_PASS)
            users, items = vectors.take(rows["slots"][chunk].T, axis=0)
            outputs[chunk] = nn.compute_raw_outputs(
                users, items, rows["meta"][chunk], layers
            )
        probability = (0.5 + 0.5 * np.tanh(0.5 * outputs)).clip(
            SCORE_CLIP, 1 - SCORE_CLIP
        )
        loss = -np.log(np.where(rows["label"], probability, 1 - probability))
        is_correct = (outputs >= 0) == rows["label"]
        role_masks = [rows["is_fit"], ~rows["is_fit"]]
        counters = np.ravel(
            [
                [mask.sum(), loss[mask].sum(), is_correct[mask].sum()]
                for mask in role_masks
            ]
        )
        return np.append(counters, 0)

    def _tally_moves(self, counters: np.ndarray) -> StateUpdates:
        return _build_state_updates(
            TALLY,
            np.arange(len(counters)),
            np.zeros((len(counters), self._width)),
            counters,
        )


def estimate_convergence_fraction(
    accumulators: np.ndarray, gain: np.ndarray
) -> np.ndarray:
    """Estimate the fraction of the distance to its optimum that each vector covers.

    ``gain`` is the increase in the vector's Adagrad accumulator over that time. The exponent is the
    sum of Adagrad's step sizes times the loss's curvature, estimated by the squared gradients.
    """
    return -np.expm1(
        -2
        * nn.VECTOR_RATE
        * gain
        / (np.sqrt(accumulators + gain) + np.sqrt(accumulators))
    )


def _build_state_updates(
    part, ids: np.ndarray, delta: np.ndarray, gain
) -> StateUpdates:
    keys = np.stack([np.full(len(ids), part), ids])
    gain = np.full(len(ids), gain, float)
    return StateUpdates(keys, delta.astype(np.float32) * gain[:, None], gain)


def _keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack([to_array(rows["part"]), to_array(rows["id"])])


def _find_key_indices(query_keys: np.ndarray, unique_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``unique_keys``, or -1 if it is missing."""
    indices = np.full(query_keys.shape[1], -1)
    for part in np.unique(unique_keys[0]):
        candidates = np.flatnonzero(unique_keys[0] == part)
        in_part = query_keys[0] == part
        candidates = candidates[np.argsort(unique_keys[1, candidates])]
        ids = query_keys[1, in_part]
        nearest = candidates.take(
            np.searchsorted(unique_keys[1, candidates], ids), mode="clip"
        )
        indices[in_part] = np.where(unique_keys[1, nearest] == ids, nearest, -1)
    return indices

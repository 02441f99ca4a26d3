"""The architectures of the four model types, and the mini-batch training loop run on each block.

dot            the dot product of the user and item vectors
concatenated   both vectors -> 64 ReLU units -> 1
deep           the same, trained with dropout on the vectors and the hidden units
hybrid         both vectors and scaled counts -> 64 -> 32 -> 1, with dropout except on the counts
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from tastemill.functions.heads import Layer

# Output widths of the dense layers and the dropout rate of each model type.
LAYER_WIDTHS = {
    "dot": (),
    "concatenated": (64, 1),
    "deep": (64, 1),
    "hybrid": (64, 32, 1),
}
DROPOUT = {"dot": 0.0, "concatenated": 0.0, "deep": 0.3, "hybrid": 0.3}

# Adam hyperparameters for the dense layers.
ADAM_RATE = 0.001
ADAM_BETA_1 = 0.9
ADAM_BETA_2 = 0.999
ADAM_EPSILON = 1e-7
# Above this learning rate a single pass becomes unstable.
MAX_ADAM_RATE = 0.008
# Learning rate multiplier for the hidden biases and the weights of the count features.
OFFSET_PACE = 0.03

# The embeddings use row-wise Adagrad: one accumulator per vector, stored as ``energy``.
VECTOR_RATE = 0.2
INITIAL_ENERGY = 1.0
INITIAL_SPREAD = 0.015

# Rows are processed in chunks small enough for their temporary arrays to stay in the CPU cache.
ROWS_PER_PASS = 224
_ROW_FIELDS = {"slots": np.intp, "meta": np.float32, "label": np.float32}


@dataclass(frozen=True)
class Network:
    """The layout of one model's weights. All dense weights are stored in one flat array."""

    model_type: str
    embedding_size: int
    n_meta: int = 0

    @property
    def shapes(self) -> list[tuple[int, int]]:
        """The (inputs, outputs) of each dense layer."""
        widths = LAYER_WIDTHS[self.model_type]
        return list(zip((2 * self.embedding_size + self.n_meta, *widths), widths))

    @property
    def n_weights(self) -> int:
        """The number of kernel and bias entries."""
        return sum((inputs + 1) * outputs for inputs, outputs in self.shapes)

    def matrices(self, flat: np.ndarray) -> list[np.ndarray]:
        """Return one view of ``flat`` per layer: its kernel, with the bias as an extra row."""
        ends = np.cumsum(
            [(inputs + 1) * outputs for inputs, outputs in self.shapes], dtype=int
        )
        parts = np.split(flat, ends, axis=-1)
        leading_dims = flat.shape[:-1]
        return [
            part.reshape(*leading_dims, -1, outputs)
            for part, (_, outputs) in zip(parts, self.shapes)
        ]

    def layers(self, flat: np.ndarray) -> list[Layer]:
        """Return (kernel, bias) views of ``flat`` for each layer."""
        return [(matrix[:-1], matrix[-1]) for matrix in self.matrices(flat)]

    def initial_weights(
        self, rng: np.random.Generator, log_odds: float = 0.0
    ) -> np.ndarray:
        """Return Glorot-uniform kernels, zero hidden biases and an output bias of ``log_odds``.

        A network that has to learn the base rate of likes first does so by switching its hidden
        units permanently on or off, and is then too linear to learn preferences. The count features
        would have the same effect, being far larger than the entries of a newly initialized vector,
        so their weights start at zero.
        """
        flat = np.zeros(self.n_weights, np.float32)
        for kernel, _ in self.layers(flat):
            kernel[:] = rng.uniform(-1, 1, kernel.shape) * math.sqrt(
                6 / sum(kernel.shape)
            )
        if self.n_meta:
            self.layers(flat)[0][0][-self.n_meta :] = 0
        flat[-1:] = log_odds
        return flat

    def paces(self) -> np.ndarray:
        """Return each weight's multiplier for Adam's learning rate.

        Adam updates all weights equally fast, regardless of the scale of their inputs. Biases and
        counts would therefore dominate within a few steps, before the vectors have learnt anything.
        """
        flat = np.ones(self.n_weights, np.float32)
        for matrix, n_counts in zip(self.matrices(flat)[:-1], (self.n_meta, 0)):
            matrix[-1 - n_counts :] = OFFSET_PACE
        return flat


def compute_raw_outputs(
    users: np.ndarray, items: np.ndarray, meta: np.ndarray, layers: Sequence[Layer]
) -> np.ndarray:
    """Compute each row's pre-sigmoid output, in the precision of ``meta`` and the layers."""
    if not layers:
        return np.einsum("ij,ij->i", users.astype(meta.dtype), items.astype(meta.dtype))
    outputs = np.empty(len(users), meta.dtype)
    for start in range(0, len(users), ROWS_PER_PASS):
        rows = slice(start, start + ROWS_PER_PASS)
        units = np.hstack([users[rows], items[rows], meta[rows]])
        for depth, (kernel, bias) in enumerate(layers):
            units = (np.maximum(units, 0, out=units) if depth else units) @ kernel
            units += bias
        outputs[rows] = units[:, 0]
    return outputs


class Gradients:
    """Backpropagates the summed cross-entropy of mini-batches, reusing its buffers.

    A call returns the gradient for the batch's vectors and stores the gradient for the dense
    weights in ``for_weights``. Stacked ``weights`` require stacked batches, one per set of weights.
    """

    def __init__(self, network: Network, weights: np.ndarray, batch_size: int):
        self.for_weights = np.zeros_like(weights)
        self._width = 2 * network.embedding_size
        self._matrices = network.matrices(weights)
        self._slopes = network.matrices(self.for_weights)
        # Each layer's inputs are followed by a constant 1, which multiplies the bias.
        batch_shape = (*weights.shape[:-1], batch_size)
        self._inputs = [
            np.ones((*batch_shape, n + 1), weights.dtype) for n, _ in network.shapes
        ]

    def __call__(
        self,
        pairs: np.ndarray,
        meta: np.ndarray,
        labels: np.ndarray,
        masks: list[np.ndarray],
    ) -> np.ndarray:
        """Compute a batch's gradients. ``masks`` has one dropout mask per layer, or is empty."""
        if not self._matrices:
            grad = _compute_output_gradient(
                np.einsum("...j,...j->...", pairs[..., 0, :], pairs[..., 1, :]), labels
            )
            return pairs[..., ::-1, :] * grad[..., None, None]
        concatenated = pairs.reshape(*labels.shape, -1)
        inputs = [buffer[..., : labels.shape[-1], :] for buffer in self._inputs]
        inputs[0][..., : self._width] = (
            concatenated * masks[0] if masks else concatenated
        )
        inputs[0][..., self._width : -1] = meta
        gates = masks[:1] or [None]
        for layer in range(1, len(inputs)):
            units = inputs[layer - 1] @ self._matrices[layer - 1]
            gates.append(
                (units > 0) * masks[layer] if masks else (units > 0).astype(units.dtype)
            )
            np.multiply(units, gates[layer], out=inputs[layer][..., :-1])
        grad = _compute_output_gradient(
            inputs[-1] @ self._matrices[-1], labels[..., None]
        )
        for layer in reversed(range(len(inputs))):
            np.matmul(inputs[layer].mT, grad, out=self._slopes[layer])
            kernel = self._matrices[layer][..., : -1 if layer else self._width, :].mT
            grad = grad * kernel if grad.shape[-1] == 1 else grad @ kernel
            if gates[layer] is not None:
                grad *= gates[layer]
        return grad.reshape(pairs.shape)


@dataclass(frozen=True)
class TrainingPass:
    """The ordered rows of one training pass, and the weights that it updates in place.

    ``rows`` has the fields ``slots`` (the user's and the item's index in ``vectors``), ``meta`` and
    ``label``. ``dense`` stacks the flat weights and Adam's two moments after ``step`` steps.
    """

    rows: np.ndarray
    vectors: np.ndarray
    energy: np.ndarray
    dense: np.ndarray
    step: int
    rng: np.random.Generator


def train_passes(
    network: Network, passes: Sequence[TrainingPass], batch_size: int, rate: float
) -> None:
    """Run independent passes of mini-batch updates, with ``rate`` as Adam's learning rate.

    With small batches, NumPy's call overhead exceeds the cost of the arithmetic, so the passes run
    in lockstep while they have full chunks of rows left. The result is identical to running each
    pass separately.
    """
    passes = sorted(passes, key=lambda p: -len(p.rows))
    offsets = np.cumsum([0, *[len(p.vectors) for p in passes]])
    scratch_row = np.zeros((1, network.embedding_size), np.float32)
    vectors = np.concatenate([*[p.vectors for p in passes], scratch_row])
    energy = np.concatenate([p.energy for p in passes])
    dense = np.stack([p.dense for p in passes], axis=1)
    rates = rate * network.paces()
    chunk_rows = batch_size * math.ceil(ROWS_PER_PASS / batch_size)
    first_occurrence = np.empty(len(vectors), np.int32)

    @lru_cache(maxsize=1)
    def get_gradients(start: int, stop: int) -> Gradients:
        return Gradients(network, dense[0, start:stop], batch_size)

    for chunk_start in range(0, len(passes[0].rows), chunk_rows):
        chunks = [
            p.rows[chunk_start : chunk_start + chunk_rows]
            for p in passes
            if len(p.rows) > chunk_start
        ]
        n_lockstep = max(1, sum(len(chunk) == chunk_rows for chunk in chunks))
        for group in [
            slice(0, n_lockstep),
            *[slice(n, n + 1) for n in range(n_lockstep, len(chunks))],
        ]:
            rows = {
                name: np.array([chunk[name] for chunk in chunks[group]], dtype)
                for name, dtype in _ROW_FIELDS.items()
            }
            rows["slots"] += offsets[group, None, None]
            gradients, group_passes = (
                get_gradients(group.start, group.stop),
                passes[group],
            )
            masks = _sample_dropout_masks(
                network, rows["label"].shape[1], [p.rng for p in group_passes]
            )
            steps = [p.step + chunk_start // batch_size for p in group_passes]
            weights = vectors, energy, dense[:, group]
            _train_chunk(
                gradients,
                rows,
                masks,
                *weights,
                first_occurrence,
                batch_size,
                steps,
                rates,
            )
    for index, (p, start, end) in enumerate(zip(passes, offsets, offsets[1:])):
        p.vectors[:], p.energy[:] = vectors[start:end], energy[start:end]
        p.dense[:] = dense[:, index]


def _train_chunk(
    gradients: Gradients,
    rows: dict[str, np.ndarray],
    masks: list[np.ndarray],
    vectors: np.ndarray,
    energy: np.ndarray,
    dense: np.ndarray,
    first_occurrence: np.ndarray,
    batch_size: int,
    steps: list[int],
    rates: np.ndarray,
) -> None:
    """Train passes in lockstep on equally many ``rows``. ``steps`` has their step counts so far.

    Only repeated occurrences of a vector within a batch need NumPy's slow, unbuffered subtraction.
    The plain assignment before it redirects those duplicates to the last row of ``vectors``, which
    is a scratch row. ``first_occurrence`` is a scratch buffer with one entry per vector.
    """
    width = vectors.shape[1]
    slots = rows["slots"]
    meta = rows["meta"]
    labels = rows["label"]
    flat_vectors = vectors.reshape(-1)
    column_offsets = np.arange(width)
    # View each vector as one record, so that it is copied whole instead of element by element.
    records = vectors.view(f"V{vectors.itemsize * width}").ravel()
    for batch_number, start in enumerate(
        range(0, labels.shape[1], batch_size), start=1
    ):
        batch = slice(None), slice(start, start + batch_size)
        batch_slots = slots[batch].ravel()
        pairs = vectors.take(slots[batch], axis=0)
        grad = gradients(
            pairs, meta[batch], labels[batch], [mask[batch] for mask in masks]
        )
        grad = grad.reshape(len(batch_slots), -1)
        np.add.at(energy, batch_slots, np.einsum("ij,ij->i", grad, grad).astype(float))
        grad *= (VECTOR_RATE / np.sqrt(energy.take(batch_slots))).astype(np.float32)[
            :, None
        ]
        pairs -= grad.reshape(pairs.shape)
        first_occurrence[batch_slots] = positions = np.arange(
            len(batch_slots), dtype=first_occurrence.dtype
        )
        np.minimum.at(first_occurrence, batch_slots, positions)
        (duplicates,), targets = (
            first_occurrence.take(batch_slots) != positions
        ).nonzero(), batch_slots.copy()
        targets[duplicates] = -1
        records.put(targets, pairs.view(records.dtype))
        if len(duplicates):
            flat_indices = batch_slots[duplicates, None] * width + column_offsets
            np.subtract.at(
                flat_vectors,
                flat_indices.ravel(),
                grad.take(duplicates, axis=0).ravel(),
            )
        if dense.size:
            _adam_step(
                dense,
                gradients.for_weights,
                [n + batch_number for n in steps],
                rates,
                batch_size,
            )
    # The moments of inactive units decay into denormal numbers, which are very slow to work with.
    dense[np.abs(dense) < 1e-20] = 0


def _compute_output_gradient(outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the cross-entropy gradient for the outputs: ``sigmoid(outputs) - labels``."""
    return 0.5 * np.tanh(0.5 * outputs) + (0.5 - labels)


def _sample_dropout_masks(
    network: Network, n_rows: int, rngs: list[np.random.Generator]
) -> list[np.ndarray]:
    rate = DROPOUT[network.model_type]
    widths = (
        [2 * network.embedding_size, *LAYER_WIDTHS[network.model_type][:-1]]
        if rate
        else []
    )
    # A uniform float is the top 24 of 32 random bits, so the raw bits can be compared directly.
    keep_threshold = math.ceil(np.float32(rate) * 2**24) << 8
    masks = []
    for width in widths:
        keep_mask = np.empty((len(rngs), n_rows * width), bool)
        for rng, pass_mask in zip(rngs, keep_mask):
            bits = rng.bit_generator.random_raw(len(pass_mask) // 2).view(np.uint32)
            np.greater_equal(bits, keep_threshold, out=pass_mask)
        masks.append(
            keep_mask.view(np.uint8).astype(np.float32).reshape(-1, n_rows, width)
        )
        masks[-1] *= np.float32(1 / (1 - rate))
    return masks


def _adam_step(
    dense: np.ndarray,
    grad: np.ndarray,
    steps: list[int],
    rates: np.ndarray,
    batch_size: int,
) -> None:
    """Apply one Adam update in place. Overwrites ``grad``.

    The moments are stored as decayed sums, which saves two passes over the arrays.
    """
    (weights, momentum, variance), corrections = dense, []
    for step in steps:
        mean_correction = (1 - ADAM_BETA_1) / (1 - ADAM_BETA_1**step)
        std_correction = math.sqrt((1 - ADAM_BETA_2) / (1 - ADAM_BETA_2**step))
        corrections.append(
            (
                ADAM_EPSILON * batch_size / std_correction,
                mean_correction / std_correction,
            )
        )
    epsilon, scale = np.array(corrections, np.float32).T[:, :, None]
    momentum *= ADAM_BETA_1
    momentum += grad
    variance *= ADAM_BETA_2
    variance += np.square(grad, out=grad)
    np.sqrt(variance, out=grad)
    grad += epsilon
    np.divide(momentum, grad, out=grad)
    grad *= rates
    grad *= scale
    weights -= grad

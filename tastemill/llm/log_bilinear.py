"""NumPy implementation of a log-bilinear language model, run on the examples of a single task.

The context tokens' embeddings are multiplied by their position matrices and summed into a predicted
vector. A token's score is the dot product of that vector and its output vector (Mnih and Teh,
2012). The output layer is a hierarchical softmax with ``TREE_DEPTH`` levels and a fan-out sized to
the vocabulary, so exact normalisation takes only a few small softmaxes. Each level is trained by
noise-contrastive estimation (NCE), which needs no normalisation. Updates are sparse: a step touches
only the vectors of its examples and their noise samples.
"""

from __future__ import annotations

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from tastemill.llm.batches import expand_runs, sizes_to_offsets

TREE_DEPTH = 3

_TILE_ROWS = 16
# Batch sizes chosen so that the working arrays fit in a core's cache.
_SCORED_TILES = 128
_LEARNT_TILES = 256
_CACHED_TOKENS = 2048
# Span length grows with the number of tokens seen, so that a small corpus still gets many steps.
_SHORTEST_SPAN = 256
_LONGEST_SPAN = 1 << 16
_SPANS_PER_SIZE = 64
_NOISE_SAMPLES = 4
_LEARNING_RATE = 0.4
_INITIAL_ACCUMULATOR = 4.0
_MIN_PROBABILITY = 1e-20
# Scores are clipped so that their exponentials stay within float32 range.
_MAX_SCORE = 40.0

# A sparse gradient as (weight row indices, values) pairs. Row indices may repeat.
Gradient = list[tuple[np.ndarray, np.ndarray]]


class Weights(NamedTuple):
    """The input embeddings, position matrices and output vectors, stacked in one matrix.

    ``squares`` is the Adagrad accumulator: the sum of squared gradients for each row.
    """

    vectors: np.ndarray
    squares: np.ndarray

    @classmethod
    def initial(cls, n_slots: int, context: int, size: int, seed: int) -> Weights:
        """Initialise weights with zero output vectors, so an untrained model is a unigram model."""
        n_edges = sum(fan_out(n_slots) ** level for level in range(1, TREE_DEPTH + 1))
        inputs = np.random.default_rng(seed).normal(0, 0.05, (n_slots + 1, size))
        positions = np.tile(np.eye(size), (context, 1)) / math.sqrt(context)
        vectors = np.vstack(
            [inputs, positions, np.zeros((n_edges, size))], dtype=np.float32
        )
        return cls(vectors, np.full(len(vectors), _INITIAL_ACCUMULATOR))

    def copy(self) -> Weights:
        """Return a deep copy that can be trained without modifying the original."""
        return Weights(self.vectors.copy(), self.squares.copy())

    def moves_to(self, trained: Weights) -> np.ndarray:
        """Return the deltas from these weights to ``trained``, in a form summable across blocks.

        The last column is each row's accumulator increase, and the others are its weighted delta.
        """
        squares_delta = trained.squares - self.squares
        scale = (self._inertia() + squares_delta).astype(np.float32)[:, None]
        deltas = (trained.vectors - self.vectors) * scale
        return np.hstack([deltas, squares_delta[:, None]], dtype=np.float32)

    def after(self, deltas: np.ndarray) -> Weights:
        """Return new weights with the summed deltas of blocks trained from these weights applied.

        A frequent word converges within every block, so its deltas are averaged. A rare word's
        deltas are summed, as if the blocks had been trained sequentially.
        """
        squares_delta = deltas[:, -1]
        scale = (self._inertia() + squares_delta).astype(np.float32)[:, None]
        return Weights(
            self.vectors + deltas[:, :-1] / scale, self.squares + squares_delta
        )

    def _inertia(self) -> np.ndarray:
        return np.sqrt(self.squares) / _LEARNING_RATE


class ExampleTiles(NamedTuple):
    """Examples grouped into tiles with the same tree path, for batched matrix multiplication.

    ``places`` holds indices into a slot sequence. Partial tiles are padded with their first index,
    and ``filled`` is false at the padding.
    """

    places: np.ndarray
    filled: np.ndarray

    def take(self, indices: np.ndarray | slice) -> ExampleTiles:
        """Return the tiles at ``indices``."""
        return ExampleTiles(self.places[indices], self.filled[indices])


class LogBilinear:
    """A log-bilinear model that trains ``weights`` in place. ``masses`` define the slot priors.

    Inputs are sequences of slot ids. A context-only slot, which is not predicted, is stored as its
    bitwise complement ``~slot``. Slot ``len(masses)`` is the padding before the start of a text.
    """

    def __init__(self, weights: Weights, masses: np.ndarray, context: int):
        self.weights = weights
        self._context = context
        self._fan = fan_out(len(masses))
        self._first_position = len(masses) + 1
        self._first_output = self._first_position + context * weights.vectors.shape[1]
        self._positions = weights.vectors[self._first_position : self._first_output]
        # Nodes are numbered in level order. Edge ``fan * n + c`` connects node n to its child c.
        leaves = (
            np.pad(masses, (0, self._fan**TREE_DEPTH - len(masses))) + _MIN_PROBABILITY
        )
        levels = [
            leaves.reshape(self._fan**level, self._fan, -1)
            for level in range(TREE_DEPTH)
        ]
        child_masses = np.vstack([level.sum(axis=2) for level in levels])
        priors = child_masses / child_masses.sum(axis=1, keepdims=True)
        self._priors = priors.astype(weights.vectors.dtype)
        self._biases = np.log(priors).ravel()
        self._noise_bounds = priors.cumsum()

    def tiles(self, sequence: np.ndarray) -> ExampleTiles:
        """Group all target positions in ``sequence`` into tiles."""
        target_idx = self._context + np.flatnonzero(sequence[self._context :] >= 0)
        n_leaves = self._fan ** (TREE_DEPTH - 1)
        leaves = (sequence[target_idx] // self._fan).astype(
            np.min_scalar_type(n_leaves)
        )
        target_idx = target_idx[np.argsort(leaves, kind="stable")]
        sizes = np.bincount(leaves)
        leaf, tile_idx = expand_runs(-(-sizes // _TILE_ROWS))
        row_offsets = np.arange(_TILE_ROWS, dtype=np.int8)
        filled = row_offsets < (sizes[leaf] - _TILE_ROWS * tile_idx)[:, None]
        starts = sizes_to_offsets(sizes)[leaf] + _TILE_ROWS * tile_idx
        return ExampleTiles(target_idx[starts[:, None] + row_offsets * filled], filled)

    def log_probabilities(self, sequence: np.ndarray) -> np.ndarray:
        """Return the natural log of each target slot's normalised probability."""
        outputs = self.weights.vectors[self._first_output :]
        node_outputs = outputs.reshape(len(self._priors), self._fan, -1)
        target_idx = self.tiles(sequence).places
        predicted = self.predict(sequence)
        nodes, last_edges = self._path(sequence[target_idx])
        branches = (nodes[:, 1:] - 1) % self._fan
        last_branches = last_edges % self._fan
        log_probs = self._biases[last_edges] + self._biases[nodes[:, 1:] - 1].sum(
            axis=1, keepdims=True
        )
        for start in range(0, len(target_idx), _SCORED_TILES):
            batch = slice(start, start + _SCORED_TILES)
            columns = predicted.take(target_idx[batch], axis=0).mT.copy()
            tile = np.arange(len(columns))
            row = np.arange(_TILE_ROWS)
            for level, node in enumerate(nodes[batch].T):
                scores = node_outputs.take(node, axis=0) @ columns
                if max(scores.max(), -scores.min()) > _MAX_SCORE:
                    scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores)
                if level < TREE_DEPTH - 1:
                    target_scores = scores[tile, branches[batch, level]]
                else:
                    target_scores = scores[tile[:, None], last_branches[batch], row]
                normalisers = self._priors[node, None] @ np.exp(scores, out=scores)
                log_probs[batch] += target_scores - np.log(normalisers[:, 0])
        result = np.empty(len(sequence))
        result[target_idx] = log_probs
        return result[sequence >= 0]

    def learn(
        self, sequence: np.ndarray, n_seen: int, rng: np.random.Generator
    ) -> None:
        """Run one Adagrad pass over ``sequence``, given ``n_seen`` tokens of earlier training.

        Output vectors are updated once per mini-batch of tiles. Input weights are updated once per
        span, in text order, so that a token's embedding is read and written once for all positions.
        """
        span_start = self._context
        while span_start < len(sequence):
            length = min(
                max((n_seen + span_start) // _SPANS_PER_SIZE, _SHORTEST_SPAN),
                _LONGEST_SPAN,
            )
            span = sequence[span_start - self._context : span_start + length]
            tiles = self.tiles(span)
            predicted = self.predict(span)
            grad_predicted = np.zeros_like(predicted)
            order = rng.permutation(len(tiles.places))
            for start in range(0, len(order), _LEARNT_TILES):
                batch = tiles.take(np.sort(order[start : start + _LEARNT_TILES]))
                noise_draws = rng.random(
                    (len(batch.places), TREE_DEPTH, _NOISE_SAMPLES)
                )
                for grad in self.output_gradient(
                    span, batch, noise_draws, predicted, grad_predicted
                ):
                    self._step(*grad)
            for grad in self.input_gradient(span, grad_predicted):
                self._step(*grad)
            span_start += length

    def output_gradient(
        self,
        sequence: np.ndarray,
        tiles: ExampleTiles,
        noise_draws: np.ndarray,
        predicted: np.ndarray,
        grad_predicted: np.ndarray,
    ) -> Gradient:
        """Return the gradient of the NCE logistic loss with respect to the output vectors.

        Examples in a tile share noise samples. ``noise_draws`` holds uniform values in [0, 1) per
        tile and level, used to sample noise from the priors, so a branch's log-odds are its score
        minus the log of the sample count. The gradient with respect to the tiles' ``predicted``
        vectors is written to ``grad_predicted``.
        """
        vectors = self.weights.vectors
        size = self.weights.vectors.shape[1]
        predicted = predicted.take(tiles.places, axis=0)
        nodes, last_edges = self._path(sequence[tiles.places])
        noise = self._noise_bounds.searchsorted(
            nodes.T[:, :, None] + noise_draws.swapaxes(0, 1)
        )
        shared_idx = np.hstack(
            [nodes[:, 1:] - 1, *noise.clip(max=len(self._biases) - 1)]
        )
        shared_idx = self._first_output + shared_idx
        leaf_idx = self._first_output + last_edges
        shared_vectors = vectors.take(shared_idx, axis=0)
        leaf_vectors = vectors.take(leaf_idx, axis=0)

        log_n_noise = math.log(noise_draws.shape[-1])
        errors = _sigmoid(shared_vectors @ predicted.mT - log_n_noise)
        errors[:, : TREE_DEPTH - 1] -= 1
        errors *= tiles.filled[:, None].astype(errors.dtype)
        leaf_errors = (
            _sigmoid(np.einsum("trd,trd->tr", predicted, leaf_vectors) - log_n_noise)
            - 1
        )
        leaf_errors = (leaf_errors * tiles.filled)[:, :, None]
        grads = (errors.mT @ shared_vectors + leaf_errors * leaf_vectors).reshape(
            -1, size
        )
        # Padding has zero gradient and is written to index 0, which is never a target.
        _as_row_view(grad_predicted).put(
            tiles.places * tiles.filled, _as_row_view(grads)
        )
        return [
            (shared_idx.ravel(), (errors @ predicted).reshape(-1, size)),
            (leaf_idx.ravel(), (leaf_errors * predicted).reshape(-1, size)),
        ]

    def input_gradient(
        self, sequence: np.ndarray, grad_predicted: np.ndarray
    ) -> Gradient:
        """Backpropagate ``grad_predicted`` to the input embeddings and position matrices."""
        slot_ids = np.maximum(sequence, ~sequence)
        context = self._context
        grad_inputs = np.zeros_like(grad_predicted)
        grad_positions = np.zeros_like(self._positions)
        transposed = [matrix.T.copy() for matrix in np.split(self._positions, context)]
        grad_matrices = np.split(grad_positions, context)
        for start in range(context, len(slot_ids), _CACHED_TOKENS):
            window = slice(start - context, start + _CACHED_TOKENS)
            embedded = self.weights.vectors.take(slot_ids[window], axis=0)
            grads = grad_predicted[start : start + _CACHED_TOKENS]
            for position, matrix in enumerate(transposed):
                input_slice = slice(position, position + len(grads))
                grad_inputs[window][input_slice] += grads @ matrix
                grad_matrices[position] += embedded[input_slice].T @ grads
        position_rows = np.arange(self._first_position, self._first_output)
        return [(slot_ids, grad_inputs), (position_rows, grad_positions)]

    def predict(self, sequence: np.ndarray) -> np.ndarray:
        """Return the predicted vector at each position in ``sequence``."""
        vectors = self.weights.vectors
        context = self._context
        slot_ids = np.maximum(sequence, ~sequence)
        matrices = np.split(self._positions, context)
        predicted = np.zeros((len(slot_ids), vectors.shape[1]), vectors.dtype)
        for start in range(context, len(slot_ids), _CACHED_TOKENS):
            embedded = vectors.take(
                slot_ids[start - context : start + _CACHED_TOKENS], axis=0
            )
            batch = predicted[start : start + _CACHED_TOKENS]
            for position, matrix in enumerate(matrices):
                batch += embedded[position : position + len(batch)] @ matrix
        return predicted

    def _step(self, rows: np.ndarray, grads: np.ndarray) -> None:
        (vectors, squares), (rows, grads) = self.weights, _sum_by_row(rows, grads)
        squares[rows] = new_squares = squares[rows] + np.einsum(
            "rd,rd->r", grads, grads
        )
        grads *= (-_LEARNING_RATE / np.sqrt(new_squares, dtype=grads.dtype))[:, None]
        grads += vectors.take(rows, axis=0)
        _as_row_view(vectors).put(rows, _as_row_view(grads))

    def _path(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each tile's node path from the root and each example's final edge to its slot."""
        last_edges = slots.astype(np.intp) + (len(self._biases) - self._fan**TREE_DEPTH)
        nodes = [last_edges[:, 0] // self._fan]
        while len(nodes) < TREE_DEPTH:
            nodes.insert(0, (nodes[0] - 1) // self._fan)
        return np.column_stack(nodes), last_edges


def fan_out(n_slots: int) -> int:
    """Return the smallest branching factor that gives the tree at least ``n_slots`` leaves."""
    return next(fan for fan in count(2) if fan**TREE_DEPTH >= n_slots)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row indices and their summed values, by differencing a cumulative sum.

    Values are viewed as complex numbers so that two columns are added at once.
    """
    packed = np.sort(rows.astype(np.int64) << 32 | np.arange(len(rows)))
    rows = packed >> 32
    totals = values.take(packed & 0xFFFFFFFF, axis=0)
    pairs = totals.view(np.result_type(totals, 1j))
    pairs.cumsum(axis=0, out=pairs)
    group_ends = np.flatnonzero(np.append(rows[1:] != rows[:-1], True))
    sums = totals.take(group_ends, axis=0)
    sums[1:] -= sums[:-1].copy()
    return rows[group_ends], sums


def _as_row_view(matrix: np.ndarray) -> np.ndarray:
    """Return a view with one void-dtype element per row, so that NumPy copies rows as a unit."""
    return matrix.view(f"V{matrix.shape[1] * matrix.itemsize}")[:, 0]

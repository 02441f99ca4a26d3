"""Vectorized scoring heads that map a left and a right vector to a score on executors.

``left`` and ``right`` precompute the terms that depend on only one side, once per vector.
``grid`` scores every left row against every right row using BLAS. ``pairs`` scores aligned rows
with a fixed summation order, so equal inputs give bitwise-identical scores at any batch position.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Layer = tuple[np.ndarray, np.ndarray]

# Tile size for one forward pass, chosen so that the hidden activations fit in the CPU cache.
_LEFT_PER_PASS, _RIGHT_PER_PASS = 2, 768


class DotHead:
    """Dot-product scoring head, equivalent to cosine similarity for unit vectors."""

    def left(self, vectors: np.ndarray) -> np.ndarray:
        return vectors

    def right(self, vectors: np.ndarray) -> np.ndarray:
        return vectors

    def grid(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left @ right.T

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", left, right)


class DenseHead:
    """MLP scoring head over both vectors, with ReLU after every layer except the last.

    The first layer is linear, so it decomposes into a left and a right projection. ``left_indices``
    and ``right_indices`` select the rows of its kernel that belong to each side.
    """

    def __init__(
        self, layers: Sequence[Layer], left_indices: list[int], right_indices: list[int]
    ):
        (kernel, self._bias), *self._later_layers = layers
        self._left_kernel = kernel[left_indices]
        self._right_kernel = kernel[right_indices]

    def left(self, vectors: np.ndarray) -> np.ndarray:
        return _deterministic_matmul(vectors, self._left_kernel) + self._bias

    def right(self, vectors: np.ndarray) -> np.ndarray:
        return _deterministic_matmul(vectors, self._right_kernel)

    def grid(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Score every left row against every right row.

        Since max(x + o, 0) = max(x, -o) + o, the left projection and biases are added only once.
        """
        offsets, folded_layers = left, []
        for kernel, bias in self._later_layers:
            folded_layers.append((np.ascontiguousarray(kernel.T), -offsets[:, :, None]))
            offsets = offsets @ kernel + bias
        scores = np.empty((len(left), len(right)))
        for col_start in range(0, len(right), _RIGHT_PER_PASS):
            columns = slice(col_start, col_start + _RIGHT_PER_PASS)
            right_tile = np.ascontiguousarray(right[columns].T)
            for row_start in range(0, len(left), _LEFT_PER_PASS):
                rows = slice(row_start, row_start + _LEFT_PER_PASS)
                activations = right_tile
                for kernel, lower_bounds in folded_layers:
                    activations = kernel @ np.maximum(activations, lower_bounds[rows])
                scores[rows, columns] = activations[:, 0]
        return np.add(scores, offsets, out=scores)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        activations = left + right
        for kernel, bias in self._later_layers:
            activations = (
                _deterministic_matmul(
                    np.maximum(activations, 0, out=activations), kernel
                )
                + bias
            )
        return activations[:, 0]


Head = DotHead | DenseHead


def _deterministic_matmul(inputs: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    return np.einsum("ij,kj->ik", inputs, np.ascontiguousarray(kernel.T))

"""Deterministic pseudorandom values computed by hashing a row's key.

Unlike ``rand(seed)``, a hash depends on neither partitioning nor row order, so a task retried
after executor loss produces the same values. Each use passes its own ``purpose``, which salts
the hash so that different samples over the same key are independent.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

RANDOM_BITS = 62
_FEISTEL_ROUNDS = 4

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def random_key(seed: int, purpose: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed integer in [0, 2 ** RANDOM_BITS)."""
    return shiftrightunsigned(
        xxhash64(lit(f"{seed}:{purpose}"), *key_cols), 64 - RANDOM_BITS
    )


def random_int_below(
    bound: Column | int, seed: int, purpose: str, *key_cols: Column | str
) -> Column:
    """Return a uniformly distributed integer in [0, bound)."""
    return random_key(seed, purpose, *key_cols) % bound


def random_key_array(seed: int, purpose: str, *key_arrays: np.ndarray) -> np.ndarray:
    """Hash integer arrays to random keys, as an executor-side analogue of ``random_key``."""
    state = np.uint64(zlib.crc32(f"{seed}:{purpose}".encode()))
    for key_array in key_arrays:
        state = state + (key_array.astype(np.uint64) + 1) * _GAMMA
        state = (state ^ state >> 30) * _MIX_1
        state = (state ^ state >> 27) * _MIX_2
        state ^= state >> 31
    return (state >> (64 - RANDOM_BITS)).astype(np.int64)


def permute_indices(
    seed: int, purpose: str, keys: np.ndarray, indices: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Map each index through a per-key pseudorandom permutation of [0, size).

    A Feistel network permutes the smallest square domain that covers the range, and cycle walking
    reapplies it to out-of-range results. A final random rotation makes every position equally
    likely, even for very small ranges.
    """
    permuted = indices.copy()
    pending = np.arange(len(indices))
    key_hashes = random_key_array(seed, purpose, keys)
    radices = np.ceil(np.sqrt(sizes)).astype(np.int64)
    while len(pending):
        key_hash = key_hashes[pending]
        radix = radices[pending]
        left, right = np.divmod(permuted[pending], radix)
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                (left + random_key_array(round_idx, purpose, key_hash + right)) % radix,
            )
        permuted[pending] = left * radix + right
        pending = pending[permuted[pending] >= sizes[pending]]
    return (permuted + key_hashes) % sizes

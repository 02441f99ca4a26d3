"""A Bloom filter over 64-bit hashes, built with Spark and queried with NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, pmod

from tastemill.functions.arrow import to_array

# A key's low bits select a filter word; the six bits at each offset select a bit in that word.
_SHIFTS = (32, 40, 48, 56)


def build(df: DataFrame, n_words: int) -> np.ndarray:
    """Build a filter of ``n_words`` 64-bit words (a power of two) from the ``key`` column."""
    bit_exprs = [
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _SHIFTS
    ]
    words = df.groupBy(pmod("key", n_words)).agg(bit_or(expr(" | ".join(bit_exprs))))
    indices, values = map(to_array, words.toArrow().columns)
    bloom = np.zeros(n_words, np.uint64)
    bloom[indices] = values.view(np.uint64)
    return bloom


def may_hold(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test unsigned keys for membership, with possible false positives but no false negatives."""
    words = bloom[(keys & (len(bloom) - 1)).view(np.int64)]
    present = np.ones(len(keys), np.uint64)
    for shift in _SHIFTS:
        present &= words >> (keys >> shift & 63)
    return present.astype(bool)

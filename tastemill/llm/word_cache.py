"""A cache that lets a tokenizer process each distinct word once instead of once per occurrence."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.functions.arrow import to_array
from tastemill.llm.batches import sizes_to_offsets
from tastemill.llm.words import Words

# There is no eviction: frequent words appear early, so a full cache just stops adding entries.
_MAX_BYTES = 24 << 20
# Each word hashes to two slots. If both are occupied, its value is recomputed next time.
_N_SLOTS = 1 << 21


class WordCache:
    """An array-backed cache of one value per word, using a fifth of the memory of a dict."""

    def __init__(self, kind: pa.DataType, n_slots: int = _N_SLOTS):
        self._words = pa.array([], pa.string())
        self._values = pa.array([], kind)
        self._slots = np.full(n_slots, -1, np.int32)

    def find(self, distinct_words: pa.Array) -> pa.Array:
        """Return the cached value for each distinct word, or null on a cache miss."""
        indices = np.full(len(distinct_words), -1)
        pending = np.arange(len(distinct_words))
        for slots in self._slots_of(distinct_words):
            entries = self._slots[slots[pending]]
            pending = pending[entries >= 0]
            entries = entries[entries >= 0]
            is_hit = to_array(
                pc.equal(self._words.take(entries), distinct_words.take(pending))
            )
            indices[pending[is_hit]], pending = entries[is_hit], pending[~is_hit]
        return self._values.take(pa.array(indices, mask=indices < 0))

    def apply(
        self, texts: pa.ListArray, compute: Callable[[list[str]], Sequence]
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the value of every word and each text's word offset, computing cache misses."""
        encoded = texts.flatten().dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.string())
        values = self.find(distinct_words)
        new_words = distinct_words.filter(values.is_null())
        new_values = pa.array(compute(to_array(new_words).tolist()), values.type)
        if self._words.nbytes + self._values.nbytes < _MAX_BYTES:
            self._remember(new_words, new_values)
        values = pc.replace_with_mask(values, values.is_null(), new_values)
        return values.take(encoded.indices), sizes_to_offsets(
            to_array(texts.value_lengths())
        )

    def _remember(self, words: pa.Array, values: pa.Array) -> None:
        indices = len(self._words) + np.arange(len(words))
        is_pending = np.ones(len(words), bool)
        for slots in self._slots_of(words):
            is_free = is_pending & (self._slots[slots] < 0)
            self._slots[slots[is_free]] = indices[is_free]
            is_pending &= self._slots[slots] != indices
        self._words = pa.concat_arrays([self._words, words])
        self._values = pa.concat_arrays([self._values, values])

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        """Return a ``(2, len(words))`` array of each word's first and second hash slot."""
        return Words.whole(words).hashes().view(np.uint32).reshape(-1, 2).T % len(
            self._slots
        )

"""Vectorized tokenization of text batches and hashing of words and n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.batches import expand_runs, sizes_to_offsets

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Sentinel word hashes that mark the start and end of a text.
START, END = np.uint64([0x243F6A8885A308D3, 0x13198A2E03707344])

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, with words stored as byte spans in a shared buffer.

    Text ``i`` starts at byte offset ``origins[i]`` and contains words ``bounds[i]:bounds[i + 1]``.
    """

    buffer: bytes
    origins: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
    ) -> Words:
        """Lowercase ASCII letters and split each text on ``separators``.

        ``separators`` must include the space character. Null texts produce no words.
        """
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        buffer = b" ".join([b"", *encoded, b" " * 8]).lower()
        translation_table = bytes(code not in separators for code in range(256))
        is_word_byte = np.frombuffer(buffer.translate(translation_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        text_offsets = sizes_to_offsets([len(text) + 1 for text in encoded]) + 1
        return cls(
            buffer, text_offsets, np.searchsorted(starts, text_offsets), starts, ends
        )

    @classmethod
    def whole(cls, strings: pa.Array) -> Words:
        """Treat each string as a single-word text, preserving case. Strings must be non-null."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(strings)], strings), ""
        )
        offsets = sizes_to_offsets(pc.binary_length(strings).to_numpy())
        buffer = joined[0].as_buffer().to_pybytes() + b" " * 8
        return cls(buffer, offsets, np.arange(len(offsets)), offsets[:-1], offsets[1:])

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
        lengths = self.ends - self.starts
        hashes = self._hash_chunks(self.starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        run_indices, positions = expand_runs((lengths[long_word_indices] - 1) // 8)
        word_indices = long_word_indices[run_indices]
        offsets = 8 * (positions + 1)
        tail_hashes = self._hash_chunks(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        np.add.at(hashes, word_indices, tail_hashes)
        return hashes

    def spellings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the words at ``indices``, or of all words by default."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.buffer))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.buffer)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(
            2 * (np.arange(len(self.starts)) if indices is None else indices)
        )

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return space-joined n-grams with the given starting word indices and lengths."""
        run_indices, positions = expand_runs(lengths)
        ngrams = pa.LargeListArray.from_arrays(
            sizes_to_offsets(lengths),
            self.spellings(start_indices[run_indices] + positions),
        )
        joined = pc.binary_join(ngrams, pa.scalar(b" ", pa.large_binary()))
        return joined.cast(pa.binary()).view(pa.string())

    def framed(
        self, values: np.ndarray, n_before: int, start_value, end_value
    ) -> np.ndarray:
        """Pad each text's per-word values with ``n_before`` start values and one end value."""
        insert_indices = np.column_stack(
            [*[self.bounds[:-1]] * n_before, self.bounds[1:]]
        )
        padding = np.array([*[start_value] * n_before, end_value], values.dtype)
        return np.insert(
            values, insert_indices.ravel(), np.tile(padding, len(insert_indices))
        )

    def _hash_chunks(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        chunks = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=1)[starts]
        chunks <<= (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
        return mix_hash64(mix_hash64(chunks) + remaining_bytes.view(np.uint64))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to decorrelate 64-bit values."""
    state = values.astype(np.uint64, copy=False) + _GAMMA
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        state ^= state >> shift
        state *= multiplier
    state ^= state >> 31
    return state


def compute_window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the ``window_size`` words starting at each position. Windows cross text boundaries."""
    window_hashes = hashes.copy()
    for offset in range(1, window_size):
        window_hashes *= _GAMMA
        window_hashes[:-offset] += hashes[offset:]
    return window_hashes

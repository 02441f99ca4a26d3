"""Compute exact token counts for a unigram tokenizer without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary pieces that end at each position of a word. The
Viterbi recursion then tracks only the best score and that path's piece count, so it needs no
lattice and no backtracking.

The behaviour matches the ``Unigram`` model of the ``tokenizers`` library with its ``Metaspace``
pre-tokenizer. Scores are summed in double precision, and ties go to the path with the longest last
piece. A character with no single-character piece may be treated as unknown, scored at the minimum
score minus ten. Consecutive unknown characters count as one token, or as one token per UTF-8 byte
with byte fallback.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tastemill.config import require
from tastemill.functions.arrow import to_array
from tastemill.llm.batches import Kernel, annotate_texts, sizes_to_offsets
from tastemill.llm.word_cache import WordCache

SPACE = "▁"
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Scores of the vocabulary pieces. ``SPACE`` in a piece marks the start of a word."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    def __post_init__(self) -> None:
        require(
            bool(self.scores) and all(self.scores),
            "a vocabulary needs non-empty pieces",
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load the non-special pieces and scores of a SentencePiece model, ignoring its normalizer."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        return cls(scores, any(map(model.is_byte, ids)))


def count_tokens(docs_df: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, the number of pieces in its best segmentation.

    Null and empty texts have zero tokens. Time and memory are linear in text length. Rows are
    processed independently without a shuffle, so duplicate rows and other columns, including nulls,
    are preserved, and empty input gives empty output. An existing ``n_tokens`` is overwritten.
    """
    scores_bc = docs_df.sparkSession.sparkContext.broadcast(dict(vocabulary.scores))
    byte_fallback = vocabulary.byte_fallback

    def make_kernel() -> Kernel:
        counter = PieceCounter(UnigramVocabulary(scores_bc.value, byte_fallback))
        cache = WordCache(pa.int64())

        def count_batch(texts: pa.Array) -> list[np.ndarray]:
            normalized = pc.replace_substring(texts.fill_null(""), SPACE, " ")
            words = pc.split_pattern(normalized, " ")
            counts, offsets = cache.apply(
                words, lambda misses: [counter.count(SPACE + w) for w in misses]
            )
            # Skip the empty first word that splitting produces for a leading space or an empty text.
            has_leading_empty = to_array(pc.equal(pc.list_element(words, 0), ""))
            prefix_sums = sizes_to_offsets(to_array(counts))
            return [
                prefix_sums[offsets[1:]] - prefix_sums[offsets[:-1] + has_leading_empty]
            ]

        return count_batch

    return annotate_texts(docs_df, "n_tokens bigint", make_kernel)


class PieceCounter:
    """Counts the tokens in a word using a count-only Viterbi recursion."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._characters = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback

    def count(self, word: str) -> int:
        """Return the number of tokens in the word's highest-scoring segmentation."""
        matches = self._automaton.iter(word)
        unknown_score = self._unknown_score
        if not self._characters.issuperset(word):
            unknown_matches = [
                (i, (1, unknown_score))
                for i, c in enumerate(word)
                if c not in self._characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        # State is indexed by a path's last character; the empty path uses the extra index -1.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * len(best_scores)
        ends_unknown = [False] * len(best_scores)
        # Matches are ordered by end position, then longest first, so a strict comparison breaks ties.
        for end, (length, score) in matches:
            prev_end = end - length
            if best_scores[prev_end] + score > best_scores[end]:
                best_scores[end] = best_scores[prev_end] + score
                ends_unknown[end] = score == unknown_score
                if not ends_unknown[end]:
                    counts[end] = counts[prev_end] + 1
                elif self._byte_fallback:
                    counts[end] = counts[prev_end] + len(word[end].encode())
                else:
                    counts[end] = counts[prev_end] + (not ends_unknown[prev_end])
        return counts[len(word) - 1]

"""An interpolated, modified Kneser-Ney language model (Chen and Goodman, 1998) stored as a table.

    p(w | h) = (a(hw) - D(a(hw))) / sum of a(h.)  +  backoff(h) * p(w | h without its first word)

``a`` is the raw count for the highest order and the continuation count (the number of distinct
preceding words) for lower orders. ``D`` has three discounts per order, and unigrams back off to a
uniform distribution over the vocabulary plus one unknown word. In log space the recursion becomes
a sum with one weight per observed n-gram, so scoring is a single join and no row depends on
adjacent rows.

Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. Each consecutive
repetition of a word maps to a distinct token, so that a page stuffed with a common word does not
score as fluent text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log10, when

from tastemill.config import require
from tastemill.llm.batches import (
    expand_runs,
    run_lengths,
    run_start_mask,
    slice_batches,
)
from tastemill.llm.sharded_weights import MAX_HOT_KEYS, TermBatch, sum_weights
from tastemill.llm.words import END, START, Words, mix_hash64
from tastemill.sources.storage import stage

# An n-gram key is the XOR of its word hashes, each rotated this many bits more than the next.
_HASH_ROTATION_BITS = 21
# Discounts for counts 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    """N-gram model whose log10 probability is ``per_token * n_tokens`` plus the n-gram weights."""

    order: int
    per_token: float
    weights: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 3) -> KneserNeyModel:
        """Train on the ``text`` column. With no training data, every text gets probability 1."""
        require(order >= 2, "the order must be at least 2")
        word_cols = [f"w{i}" for i in range(order)]
        schema = ", ".join(f"{word_col} bigint" for word_col in word_cols)
        ngrams = docs.select("text").mapInArrow(
            partial(_extract_full_ngrams, names=word_cols), schema
        )
        ngram_counts = [
            stage(
                ngrams.groupBy(word_cols).count().withColumn("adjusted", col("count"))
            )
        ]
        for length in range(order - 1, 0, -1):
            count_aggs = F.sum("count").alias("count"), F.count("*").alias("adjusted")
            ngram_counts.insert(
                0, stage(ngram_counts[0].groupBy(word_cols[-length:]).agg(*count_aggs))
            )

        probs, per_token = _unigram_probabilities(ngram_counts[0])
        weight_dfs = [_log_weights(probs, word_cols[-1:], col("p") / col("inherited"))]
        for length, counts in enumerate(ngram_counts[1:], 2):
            ngram_cols = word_cols[-length:]
            probs, contexts = _interpolate(counts, probs, ngram_cols)
            weight_dfs.append(
                _log_weights(probs, ngram_cols, col("p") / col("inherited"))
            )
            weight_dfs.append(_log_weights(contexts, ngram_cols[:-1], col("backoff")))
        by_key = reduce(DataFrame.union, weight_dfs).groupBy("key")
        weights = by_key.agg(
            F.max("count").alias("count"), F.sum("weight").alias("weight")
        )
        return cls(order, per_token, stage(weights))

    def score(self, docs: DataFrame, max_hot_keys: int = MAX_HOT_KEYS) -> DataFrame:
        """Return ``n_tokens``, ``log10_probability`` and ``perplexity`` for each ``doc_id``."""
        order = self.order
        sums = sum_weights(
            docs,
            self.weights,
            lambda: partial(_extract_terms, order=order),
            max_hot_keys,
        )
        log_prob = col("weight") + col("n_tokens") * self.per_token
        perplexity = F.pow(10.0, -log_prob / col("n_tokens")).alias("perplexity")
        return sums.select(
            "doc_id", "n_tokens", log_prob.alias("log10_probability"), perplexity
        )


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> Sequence[float]:
    """Estimate the three discounts from the number of n-grams with each count."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    base = n[1] / (n[1] + 2 * n[2])
    discounts = [
        count - (count + 1) * base * n[count + 1] / n[count] for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _with_discounts(counts: DataFrame) -> DataFrame:
    adjusted = col("adjusted")
    counts_of_counts = dict(
        counts.filter(adjusted <= 4).groupBy(adjusted).count().collect()
    )
    d1, d2, d3_plus = estimate_discounts(counts_of_counts)
    discount = when(adjusted == 1, d1).when(adjusted == 2, d2).otherwise(d3_plus)
    return counts.withColumn("discount", discount)


def _unigram_probabilities(counts: DataFrame) -> tuple[DataFrame, float]:
    """Return the unigram probabilities and the log10 probability of an unknown word."""
    counts = _with_discounts(counts)
    vocab_size, total, discount_mass = counts.agg(
        F.count("*"), F.sum("adjusted"), F.sum("discount")
    ).first()
    unknown_prob = discount_mass / total / (vocab_size + 1) if vocab_size else 1.0
    counts = counts.withColumn("total", lit(total or 1))
    return _with_probability(counts, lit(unknown_prob)), math.log10(unknown_prob)


def _interpolate(
    counts: DataFrame, lower_order: DataFrame, ngram_cols: list[str]
) -> tuple[DataFrame, ...]:
    """Return one order's interpolated n-gram probabilities, and its contexts with ``backoff``."""
    counts = _with_discounts(counts)
    contexts = counts.groupBy(ngram_cols[:-1]).agg(
        F.sum("count").alias("count"),
        F.sum("adjusted").alias("total"),
        (F.sum("discount") / F.sum("adjusted")).alias("backoff"),
    )
    contexts = stage(contexts)
    lower_probs = lower_order.select(*ngram_cols[1:], col("p").alias("shorter_p"))
    joined = counts.join(contexts.drop("count"), ngram_cols[:-1]).join(
        lower_probs, ngram_cols[1:]
    )
    return _with_probability(joined, col("backoff") * col("shorter_p")), contexts


def _with_probability(counts: DataFrame, backoff_prob: Column) -> DataFrame:
    discounted_prob = (col("adjusted") - col("discount")) / col("total")
    return counts.withColumns(
        {"inherited": backoff_prob, "p": discounted_prob + backoff_prob}
    )


def _log_weights(df: DataFrame, ngram_cols: list[str], factor: Column) -> DataFrame:
    rotations = [
        (word, _HASH_ROTATION_BITS * i % 64)
        for i, word in enumerate(reversed(ngram_cols))
    ]
    rotated = [
        f"(shiftleft({word}, {n}) | shiftrightunsigned({word}, {-n % 64}))"
        for word, n in rotations
    ]
    key = expr(" ^ ".join(rotated))
    return df.select(key.alias("key"), "count", log10(factor).alias("weight"))


def _tokenize_padded(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all tokens, with ``order - 1`` start tokens before each text, and word counts."""
    words = Words.of(texts)
    tokens = words.framed(words.hashes(), order - 1, START, END)
    _, run_offsets = expand_runs(run_lengths(run_start_mask(tokens)))
    repeat_idx = np.flatnonzero((run_offsets > 0) & (tokens != START))
    tokens[repeat_idx] = mix_hash64(
        tokens[repeat_idx] + run_offsets[repeat_idx].view(np.uint64)
    )
    return tokens, words.counts


def _extract_full_ngrams(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    order = len(names)
    for batch in slice_batches(batches):
        tokens, _ = _tokenize_padded(batch["text"], order)
        starts = np.flatnonzero(tokens != START) - (order - 1)
        yield pa.record_batch(
            [tokens[starts + i].view(np.int64) for i in range(order)], names
        )


def _extract_terms(texts: pa.Array, order: int) -> TermBatch:
    """Extract the n-grams of every order that end at a token or at a text's last start token."""
    tokens, n_words = _tokenize_padded(texts, order)
    row_idx, positions = expand_runs(n_words + order)
    keys, rows, hashes = [], [], tokens
    for length in range(1, order + 1):
        is_valid = positions >= max(order - 2, length - 1)
        keys.append(hashes[is_valid])
        rows.append(row_idx[is_valid])
        hashes = tokens ^ np.roll(
            hashes << _HASH_ROTATION_BITS | hashes >> (64 - _HASH_ROTATION_BITS), 1
        )
    return TermBatch(
        np.concatenate(keys), np.concatenate(rows), n_words + 1, np.zeros(len(texts))
    )

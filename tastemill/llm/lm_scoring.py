"""Train a log-bilinear language model on a corpus and score documents with it.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text. All
tokens are counted in a table. Each word that reaches a minimum count gets a dedicated vocabulary
slot with its own embeddings. Rare words share slots based on their suffix (the last two bytes) and
split the slot's probability in proportion to their add-one counts. Each shared slot reserves one
extra outcome for unseen words, so the model is normalised over the whole vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log10, xxhash64

from tastemill.config import require
from tastemill.functions.arrow import to_array
from tastemill.functions.draws import random_int_below
from tastemill.llm.batches import (
    expand_runs,
    map_texts,
    sizes_to_offsets,
    slice_batches,
)
from tastemill.llm.lm_training import train
from tastemill.llm.log_bilinear import LogBilinear, Weights
from tastemill.llm.sharded_weights import MAX_HOT_KEYS, TermBatch, sum_weights
from tastemill.llm.words import END, Words
from tastemill.sources.storage import stage

# Longer texts are split into chunks for training, each prefixed with its preceding context.
_CHUNK_TOKENS = 2048
_N_SUFFIXES = 1 << 16


@dataclass(frozen=True)
class LanguageModelSettings:
    """Context length, embedding size, and frequency thresholds for dedicated embeddings.

    A word needs at least ``min_count`` occurrences and ``min_share`` of all tokens. At most
    ``1 / min_share`` words can qualify, which bounds the size of the broadcast weights. Each task
    trains on up to roughly ``block_tokens`` tokens before weights are merged across tasks.
    """

    context: int = 4
    size: int = 16
    min_count: int = 10
    min_share: float = 1e-6
    block_tokens: int = 2_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.context,
            self.size,
            self.min_count,
            self.min_share,
            self.block_tokens,
        )
        require(min(values) > 0, "the settings must be positive")
        require(self.size % 2 == 0, "the embedding size must be even")


class SlotVocabulary(NamedTuple):
    """Mapping from tokens to vocabulary slots.

    ``keys`` holds the hashes of the frequent words, ``numbers`` their slot ids followed by those of
    the suffixes, and ``masses`` the total smoothed count of each slot.
    """

    keys: pd.Index
    numbers: np.ndarray
    masses: np.ndarray

    def encode(
        self, texts: pa.Array, context: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token keys, the token count per text, and the padded model input sequence."""
        keys, suffixes, n_tokens = _tokenize(texts)
        key_idx = self.keys.get_indexer(keys.view(np.int64))
        slots = self.numbers[np.where(key_idx >= 0, key_idx, len(self.keys) + suffixes)]
        starts = np.repeat(sizes_to_offsets(n_tokens)[:-1], context)
        return keys, n_tokens, np.insert(slots, starts, ~len(self.masses))


@dataclass(frozen=True)
class LanguageModel:
    """A trained model and the ``key, count`` table of its ``train_tokens`` training tokens."""

    settings: LanguageModelSettings
    counts: DataFrame
    train_tokens: int
    slots: SlotVocabulary
    weights: Weights

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
    ) -> LanguageModel:
        """Train on the full ``text`` of every row, without deduplicating.

        Null text is treated as empty, and empty input yields a model with an empty vocabulary.
        Words with equal counts are ordered by key. Counts and weights are independent of row order,
        partitioning and the number of executors.
        """
        rows = map_texts(
            docs.select("text"), _count_tokens, "key bigint, ending bigint, n bigint"
        )
        counts = stage(rows.groupBy("key", "ending").agg(F.sum("n").alias("count")))
        n_tokens = counts.agg(F.sum("count")).first()[0] or 0
        vocab = _assign_slots(
            counts, max(settings.min_count, settings.min_share * n_tokens)
        )

        context, seed = settings.context, settings.seed
        vocab_bc = docs.sparkSession.sparkContext.broadcast(vocab)
        shuffle_key = random_int_below(
            max(1, n_tokens), seed, "language model", "origin", "number", "slots"
        )
        chunks = _pieces(docs, vocab_bc, context).select(
            shuffle_key.alias("lot"), "slots"
        )
        initial = Weights.initial(len(vocab.masses), context, settings.size, seed)
        weights = train(
            chunks,
            n_tokens,
            initial,
            vocab.masses,
            context,
            settings.block_tokens,
            seed,
        )
        vocab_bc.destroy()
        return cls(settings, counts, n_tokens, vocab, weights)

    def score(self, docs: DataFrame, max_hot_keys: int = MAX_HOT_KEYS) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each ``doc_id``.

        ``score`` is the text's log10 probability under this model, and ``base_score`` its log10
        probability under the add-one unigram model. Null or empty text is scored as a single end
        token, and long texts are not truncated. Rows with the same ``doc_id``, including null, are
        summed as one document. Other columns are ignored regardless of name, and empty input yields
        an empty result.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast((self.slots, self.weights))
        context = self.settings.context

        def make_kernel() -> Callable[[pa.Array], TermBatch]:
            vocab, model_weights = model_bc.value
            model = LogBilinear(model_weights, vocab.masses, context)
            log_masses = np.log(vocab.masses)

            def score_batch(texts: pa.Array) -> TermBatch:
                keys, n_tokens, sequence = vocab.encode(texts, context)
                log_probs = (
                    model.log_probabilities(sequence)
                    - log_masses[sequence[sequence >= 0]]
                )
                rows = np.repeat(np.arange(len(texts)), n_tokens)
                return TermBatch(
                    keys, rows, n_tokens, np.bincount(rows, log_probs) / math.log(10)
                )

            return score_batch

        weights = self.counts.withColumn("weight", log10(col("count") + 1))
        log_unigram_total = math.log10(self.train_tokens + self.counts.count() + 1)
        return sum_weights(
            docs, weights, make_kernel, max_hot_keys, spare_memory=False
        ).select(
            "doc_id",
            "n_tokens",
            col("n_found").alias("n_known"),
            (col("weight") - col("n_tokens") * log_unigram_total).alias("base_score"),
            (col("weight") + col("extra")).alias("score"),
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's key and suffix, and the token count per text."""
    words = Words.of(texts)
    text_bytes = np.frombuffer(words.buffer, np.uint8)
    second_last = text_bytes[np.maximum(words.ends - 2, words.starts)]
    suffixes = text_bytes[words.ends - 1].astype(np.int32) << 8 | second_last
    return (
        words.framed(words.hashes(), 0, 0, END),
        words.framed(suffixes, 0, 0, 0),
        words.counts + 1,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        keys, suffixes, _ = _tokenize(batch["text"])
        codes, unique_keys = pd.factorize(keys.view(np.int64))
        key_suffixes = np.empty(len(unique_keys), np.int64)
        key_suffixes[codes] = suffixes
        yield pa.record_batch(
            {"key": unique_keys, "ending": key_suffixes, "n": np.bincount(codes)}
        )


def _assign_slots(counts: DataFrame, min_count: float) -> SlotVocabulary:
    """Assign slot ids by suffix and descending mass, so that similar words share tree nodes.

    A suffix below the minimum count falls back to the slot of the next lower suffix, but never to
    that of suffix 0, which is reserved for the end token.
    """
    frequent = (
        counts.filter(col("count") >= math.ceil(min_count)).toArrow().sort_by("key")
    )
    totals = counts.groupBy("ending").agg(F.sum(col("count") + 1)).toArrow()
    suffix_masses = np.zeros(_N_SUFFIXES, np.int64)
    suffix_masses[to_array(totals[0])] = to_array(totals[1])
    classes = np.cumsum(np.append([0, 1], suffix_masses[2:] > min_count))
    word_masses = to_array(frequent["count"]) + 1
    word_classes = classes[to_array(frequent["ending"])]
    shared_masses = 1 + np.bincount(classes, suffix_masses)
    np.subtract.at(shared_masses, word_classes, word_masses)
    masses = np.concatenate([word_masses, shared_masses])
    order = np.lexsort(
        [-masses, np.concatenate([word_classes, np.arange(len(shared_masses))])]
    )
    slot_ids = np.argsort(order).astype(np.int32)
    slot_ids = np.concatenate(
        [slot_ids[: len(word_masses)], slot_ids[len(word_masses) + classes]]
    )
    return SlotVocabulary(pd.Index(to_array(frequent["key"])), slot_ids, masses[order])


def _pieces(docs: DataFrame, vocab_bc: Broadcast, context: int) -> DataFrame:
    """Encode texts as ``origin, number, slots`` chunks that overlap by ``context`` tokens."""

    def chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            _, n_tokens, sequence = vocab_bc.value.encode(batch["text"], context)
            offsets = sizes_to_offsets(n_tokens + context)
            rows, chunk_idx = expand_runs(-(-n_tokens // _CHUNK_TOKENS))
            starts = offsets[rows] + chunk_idx * _CHUNK_TOKENS
            ends = np.minimum(starts + context + _CHUNK_TOKENS, offsets[rows + 1])
            packed = [sequence[start:end].tobytes() for start, end in zip(starts, ends)]
            columns = [batch["origin"].take(rows), chunk_idx, packed]
            yield pa.record_batch(columns, ["origin", "number", "slots"])

    texts = docs.select(xxhash64("doc_id").alias("origin"), "text")
    return map_texts(texts, chunk_texts, "origin bigint, number bigint, slots binary")

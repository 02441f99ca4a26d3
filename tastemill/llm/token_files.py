"""Store token ids as Parquet list columns, in document order and optimized for selective reads.

Files are range-partitioned and sorted by ``doc_id``, so row group statistics and page indexes let
a reader skip directly to the pages of the requested documents. Lengths and metadata are separate
columns and can be read without scanning any tokens.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    nvl,
    octet_length,
    row_number,
    struct,
    xxhash64,
)
from tokenizers import AddedToken, Tokenizer

from tastemill.config import require
from tastemill.functions.arrow import to_array
from tastemill.functions.vectors import search_sorted
from tastemill.llm.batches import annotate_texts, sizes_to_offsets
from tastemill.llm.prefix_sums import with_prefix_sums
from tastemill.llm.word_cache import WordCache
from tastemill.sources.storage import stage

# Reserved column names, and the estimated size of a row in bytes, excluding its text.
_OWN_COLUMNS = ("doc_id", "text", "n_tokens", "token_ids", "place", "start")
_ROW_BYTES = 64
_WORDS_PER_CALL = 256
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_SPACING_PROBE = " One two,\tthree\n 4 "


@dataclass(frozen=True)
class TokenLayout:
    """File sizing and Parquet encoding options.

    ``encoding`` is ``dictionary``, which bit-packs the ids that occur, or ``delta``. Smaller row
    groups and pages make selective reads cheaper and files slightly larger. Parquet writers in one
    JVM share their encoding selection, so a concurrent write can change it; the data is unaffected.
    A file holds ``text_bytes_per_file`` of text, plus at most one document. The default is four
    times ``spark.sql.files.maxPartitionBytes``.
    """

    encoding: str = "dictionary"
    text_bytes_per_file: int | None = None
    row_group_bytes: int = 16 << 20
    page_bytes: int = 128 << 10
    compression: str = "zstd"

    def __post_init__(self) -> None:
        require(
            self.encoding in ("dictionary", "delta"),
            f"unknown encoding {self.encoding!r}",
        )

    def writer_options(self) -> dict[str, object]:
        """Return the Parquet writer options. Version 2 delta-encodes non-dictionary integers."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 100,
            "parquet.page.row.count.limit": 1000,
            "parquet.column.statistics.enabled#token_ids.list.element": False,
            "parquet.size.statistics.enabled": False,
            "parquet.enable.dictionary#doc_id": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
        }


@dataclass(frozen=True)
class TokenEncoding:
    """A ``tokenizers`` library file and the end-of-document id appended to every document.

    ``by_word`` encodes each distinct word once, which is several times faster. It produces the same
    ids for tokenizers that split on whitespace and discard it, and is rejected for all others.
    """

    tokenizer_file: str
    end_id: int
    by_word: bool = False


def encode(docs_df: DataFrame, encoding: TokenEncoding) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``token_ids``; both include the end-of-document id."""
    tokenizer_json = Path(encoding.tokenizer_file).read_text(encoding="utf-8")
    if encoding.by_word:
        tokenizer = _load_tokenizer(tokenizer_json)
        per_word_ids = list(
            chain.from_iterable(_encode_texts(tokenizer, _SPACING_PROBE.split()))
        )
        require(
            [per_word_ids] == _encode_texts(tokenizer, [_SPACING_PROBE]),
            "this tokenizer keeps white space",
        )
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(tokenizer_json)
    added_schema = "n_tokens bigint, token_ids array<int>"
    return annotate_texts(
        docs_df, added_schema, lambda: _BatchEncoder(tokenizer_bc.value, encoding)
    )


def write_tokens(
    docs_df: DataFrame,
    path: str,
    encoding: TokenEncoding,
    metadata: Sequence[str] = (),
    layout: TokenLayout = TokenLayout(),
) -> DataFrame:
    """Write ``doc_id``, the ``metadata`` columns and the tokens to ``path`` and return the table.

    A null or empty text encodes to just the end-of-document id, and long texts are never split
    across lists. Duplicate rows are kept. Rows with the same ``doc_id`` are ordered by a hash of
    their text, and null ids sort first. Null metadata stays null, and metadata columns with a
    reserved name are prefixed with ``meta_``. All other columns are dropped regardless of name.
    Empty input produces a readable, empty table. Fails if ``path`` already exists.
    """
    meta_cols = [
        col(c).alias(f"meta_{c}" if c.lower() in _OWN_COLUMNS else c) for c in metadata
    ]
    boundaries = _compute_file_boundaries(docs_df, layout)
    partition_id = (
        search_sorted(col("doc_id"), boundaries, "bigint") if boundaries else lit(0)
    )
    partitioned_df = docs_df.select("doc_id", *meta_cols, "text").repartitionById(
        len(boundaries) + 1, partition_id
    )
    tokens_df = encode(
        partitioned_df.sortWithinPartitions("doc_id", xxhash64("text")), encoding
    )
    tokens_df.write.mode("errorifexists").options(**layout.writer_options()).parquet(
        path
    )
    return read_tokens(docs_df.sparkSession, path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token table and add ``place``, a sort key for the physical row order.

    Filters on ``doc_id`` skip row groups and pages, and unselected columns are pruned.
    """
    row_position = struct("_metadata.file_name", "_metadata.row_index")
    return spark.read.parquet(path).withColumn("place", row_position)


def with_start_offsets(tokens_df: DataFrame) -> DataFrame:
    """Drop ``token_ids`` and add ``start``, the total number of tokens in all preceding rows."""
    staged_df = stage(tokens_df.drop("token_ids"))
    return with_prefix_sums(staged_df, ["doc_id", "place"], start="n_tokens")


def sort_by_training_order(tokens_df: DataFrame, schedule_df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id, position`` of a ``Mix.training_order``, sorted by position.

    The n-th copy of a document is joined to its n-th position, so each id must identify one text.
    """
    copy_rank = row_number().over(Window.partitionBy("doc_id").orderBy("place"))
    position_rank = row_number().over(Window.partitionBy("doc_id").orderBy("position"))
    positions_df = schedule_df.select(
        "doc_id", "position", position_rank.alias("_copy")
    )
    joined_df = (
        tokens_df.drop("position")
        .withColumn("_copy", copy_rank)
        .join(positions_df, ["doc_id", "_copy"])
    )
    return joined_df.drop("_copy").orderBy("position")


def _compute_file_boundaries(docs_df: DataFrame, layout: TokenLayout) -> list[int]:
    """Return the starting ``doc_id`` of each file after the first, sized so every core gets a file."""
    spark = docs_df.sparkSession
    n_bytes = nvl(octet_length("text"), lit(0)).cast("bigint")
    sizes_df = stage(
        docs_df.groupBy("doc_id").agg(F.sum(n_bytes + _ROW_BYTES).alias("size"))
    )
    bytes_per_core = (
        sizes_df.agg(F.sum("size")).first()[0] or 0
    ) // spark.sparkContext.defaultParallelism
    bytes_per_task = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    bytes_per_file = min(
        layout.text_bytes_per_file or 4 * bytes_per_task, bytes_per_core + 1
    )
    offsets_df = with_prefix_sums(sizes_df, ["doc_id"], start="size").filter(
        f"start >= {bytes_per_file}"
    )
    boundaries_df = offsets_df.groupBy(expr(f"start div {bytes_per_file}")).agg(
        F.min("doc_id")
    )
    return sorted(first_id for _, first_id in boundaries_df.collect())


class _BatchEncoder:
    """Encodes batches of texts into token counts and token ids."""

    def __init__(self, tokenizer_json: str, encoding: TokenEncoding):
        self._tokenizer = _load_tokenizer(tokenizer_json)
        self._encoding = encoding
        if encoding.by_word:
            # Words never contain a newline, so a newline token can delimit many words in one call.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            self._cache, self._plain = WordCache(pa.binary()), _LatinWordEncoder(
                self._tokenizer
            )

    def __call__(self, texts: pa.Array) -> list:
        encode_slice = self._by_word if self._encoding.by_word else self._by_text
        ids, offsets = encode_slice(texts.fill_null(""))
        ids = np.insert(ids, offsets[1:], self._encoding.end_id)
        lengths = np.diff(offsets) + 1
        return [lengths, pa.ListArray.from_arrays(sizes_to_offsets(lengths), ids)]

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = _encode_texts(self._tokenizer, texts.to_pylist())
        return np.fromiter(chain.from_iterable(id_lists), np.int32), sizes_to_offsets(
            list(map(len, id_lists))
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        parts, offsets = self._cache.apply(
            self._plain.split(dict_encoded.dictionary), self._packed_ids
        )
        stems = parts.take(offsets[:-1])
        suffixes = parts.take(offsets[:-1] + 1)
        packed = pc.binary_join_element_wise(stems, suffixes, b"").take(
            dict_encoded.indices
        )
        word_offsets = sizes_to_offsets(to_array(pc.binary_length(packed))) // 4
        ids = np.frombuffer(packed.buffers()[2], np.int32, word_offsets[-1])
        return ids, word_offsets[sizes_to_offsets(to_array(words.value_lengths()))]

    def _packed_ids(self, words: list[str]) -> list[bytes]:
        fast_ids = list(map(self._plain.packed_ids, words))
        fallback_ids = iter(
            self._full_encoding(
                [word for word, ids in zip(words, fast_ids) if ids is None]
            )
        )
        return [next(fallback_ids) if ids is None else ids for ids in fast_ids]

    def _full_encoding(self, words: list[str]) -> list[bytes]:
        starts = range(0, len(words), _WORDS_PER_CALL)
        chunks = [
            "\n".join(words[start : start + _WORDS_PER_CALL]) + "\n" for start in starts
        ]
        ids = np.fromiter(
            chain.from_iterable(_encode_texts(self._tokenizer, chunks)), np.int32
        )
        newline_offsets = 4 * np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        packed = ids.tobytes()
        return [
            packed[prev_end + 4 : end]
            for prev_end, end in pairwise([-4, *newline_offsets.tolist()])
        ]


class _LatinWordEncoder:
    """Fast path that passes words of Latin letters directly to the tokenizer's model.

    Normalization and pre-tokenization cost three times as much as the model. Their effect on each
    letter and punctuation mark is computed once, and only characters that they handle independently
    of context use the fast path.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._normalized = {}
        for letter in _LATIN_LETTERS:
            normalized = "".join(self._pieces(letter))
            if self._pieces(f"a{letter}{letter}a") == [f"a{normalized}{normalized}a"]:
                self._normalized[ord(letter)] = normalized
        self._letters = frozenset(map(chr, self._normalized))
        self._marks = "".join(
            m for m in punctuation if self._pieces(f"a{m}") == ["a", m]
        )
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # Added tokens are matched first, so disable the fast path if one could occur in such a word.
        if self._is_plain(pa.array(added_tokens)).true_count:
            self._letters = frozenset()

    def split(self, words: pa.Array) -> pa.ListArray:
        """Split each word into its letters and trailing punctuation, which encode independently."""
        is_plain = self._is_plain(words)
        stems = pc.if_else(is_plain, pc.ascii_rtrim(words, self._marks), words)
        suffixes = pc.if_else(
            is_plain, pc.utf8_ltrim(words, "".join(self._letters)), ""
        )
        interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        parts = pa.concat_arrays([stems, suffixes]).take(interleaved_indices)
        return pa.ListArray.from_arrays(2 * np.arange(len(words) + 1), parts)

    def packed_ids(self, word: str) -> bytes | None:
        """Return the packed token ids of a word made up of fast-path letters, otherwise None."""
        if not word or not self._letters.issuperset(word):
            return None
        tokens = self._model.tokenize(word.translate(self._normalized))
        return array("i", [token.id for token in tokens]).tobytes()

    def _is_plain(self, words: pa.Array) -> pa.Array:
        suffixes = pc.utf8_ltrim(words, "".join(self._letters))
        return pc.equal(pc.ascii_rtrim(suffixes, self._marks), "")

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> list[list[int]]:
    """Encode one text per call, because a larger batch would use more cores than the task has."""
    return [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]

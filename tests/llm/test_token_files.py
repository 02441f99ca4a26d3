import random
import zlib
from concurrent.futures import wait
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tastemill.llm import jobs
from tastemill.llm.batches import SLICE_BYTES, map_texts
from tastemill.llm.tables import read_table, tokenizer_file
from tastemill.llm.token_files import (
    TokenEncoding,
    TokenLayout,
    encode,
    with_start_offsets,
    write_tokens,
)
from tests.helpers import get_physical_plan, read_pandas, collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    disable_broadcast_joins,
    with_clashing_columns,
)


def compute_expected_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [(jobs.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, name, by_word):
    disable_broadcast_joins(spark)
    texts = [*EDGE_CASE_TEXTS, "it's<|endoftext|>here <|startoftext|>", "é İ \x85z"]
    doc_ids = [None, -5, 0, 1, 2, 3, 7, 7, 8, 9, 10, 2**62]
    docs = with_clashing_columns(documents(spark, texts[::-1], doc_ids[::-1]))
    encoding = TokenEncoding(tokenizer_file(name), 2, by_word)
    tokens_df = write_tokens(docs, str(tmp_path / "out"), encoding, metadata=["lang"])
    expected = compute_expected_token_ids(name, texts)
    columns = pq.read_table(tmp_path / "out").to_pydict()
    assert list(columns) == ["doc_id", "lang", "n_tokens", "token_ids"]
    assert (columns["doc_id"], columns["token_ids"]) == (doc_ids, expected)
    offsets = accumulate(map(len, expected), initial=0)
    assert collect_sorted_rows(
        with_start_offsets(tokens_df).select("doc_id", "start")
    ) == list(zip(doc_ids, offsets))


def test_splits_files_by_size_and_preserves_clashing_metadata_columns(spark, tmp_path):
    docs = with_clashing_columns(
        documents(spark, ["long " * 2000] * 20 + ["short"] * 1000)
    )
    encoding = TokenEncoding(tokenizer_file(jobs.WORD_TOKENIZER), 2, by_word=True)
    layout = TokenLayout(text_bytes_per_file=40_000)
    tokens_df = write_tokens(
        docs, str(tmp_path / "out"), encoding, ["n_tokens", "place"], layout
    )
    tokens_per_file = tokens_df.groupBy("place.file_name").sum("n_tokens").collect()
    assert (
        len(tokens_per_file) == 7
        and max(n_tokens for _, n_tokens in tokens_per_file) == 4 * 2001
    )
    assert set(
        collect_sorted_rows(tokens_df.select("meta_n_tokens", "meta_place"))
    ) == {("theirs", "theirs")}


def test_map_texts_bounds_arrow_batch_size(spark):
    def get_batch_sizes(batches):
        yield pa.record_batch({"size": [batch.nbytes for batch in batches]})

    texts = spark.range(300, numPartitions=1).selectExpr(
        "repeat('x', 100000) || id AS text"
    )
    assert (
        max(map_texts(texts, get_batch_sizes, "size bigint").collect()).size
        < SLICE_BYTES + 200_000
    )


def test_per_word_encoding_matches_full_text_encoding_for_unicode_characters(spark):
    rng = random.Random(0)
    chars = [*map(chr, range(0x400)), *".,;:!? ab" * 50]
    texts = [
        "".join(rng.choices(chars[: rng.choice([0x100, 0x250])] + chars[0x400:], k=500))
        for _ in range(200)
    ]
    texts += [f"{char} a{char}. {char}b," for char in chars]
    encoding = TokenEncoding(tokenizer_file(jobs.WORD_TOKENIZER), 2, by_word=True)
    result = encode(documents(spark, texts), encoding).collect()
    assert [row.token_ids for row in result] == compute_expected_token_ids(
        jobs.WORD_TOKENIZER, texts
    )


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    encoding = TokenEncoding(tokenizer_file("byte_bpe_50k.json"), 2, by_word=True)
    with pytest.raises(ValueError, match="keeps white space"):
        write_tokens(documents(spark, ["a b"]), str(tmp_path / "out"), encoding)


@pytest.mark.parametrize("kind", ["dictionary", "delta"])
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, medium_dir, tmp_path, pooled_tests, kind
):
    # Parquet writers in the same JVM share encoding settings, so no other test may write concurrently.
    wait(pooled_tests.values())
    parquet_encoding = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
        kind
    ]
    encoding = TokenEncoding(tokenizer_file(jobs.WORD_TOKENIZER), 2, by_word=True)
    layout = TokenLayout(kind, row_group_bytes=64 << 10, page_bytes=32 << 10)
    docs = read_table(spark, medium_dir, "documents")
    tokens_df = write_tokens(docs, str(tmp_path / "out"), encoding, layout=layout)
    metadata = pq.read_metadata(min(tmp_path.glob("out/*.parquet")))
    id_column, _, token_column = map(metadata.row_group(0).column, range(3))
    assert metadata.num_row_groups > 2 and parquet_encoding in token_column.encodings
    assert "DELTA_BINARY_PACKED" in id_column.encodings
    assert id_column.has_column_index and token_column.has_offset_index
    plan = get_physical_plan(tokens_df.filter("doc_id = 7").select("n_tokens"))
    assert "EqualTo(doc_id,7)" in plan and "token_ids" not in plan


def test_token_index_reports_offsets_lengths_and_checksums(spark, small_dir):
    docs = read_pandas(small_dir, "documents").sort_values("doc_id")
    sequences = compute_expected_token_ids(jobs.WORD_TOKENIZER, docs.text)
    lengths = list(map(len, sequences))
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in sequences]
    expected = zip(docs.doc_id, accumulate(lengths, initial=0), lengths, checksums)
    assert collect_sorted_rows(jobs.token_index(spark, small_dir).drop("file")) == list(
        expected
    )


def test_empty_input_writes_empty_table_that_is_not_overwritten(spark, tmp_path):
    assert jobs.store_tokens(documents(spark, []), str(tmp_path / "out")).isEmpty()
    assert collect_sorted_rows(
        jobs.store_tokens(documents(spark, [None])).select("n_tokens")
    ) == [(1,)]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        jobs.store_tokens(documents(spark, ["a"]), str(tmp_path / "out"))

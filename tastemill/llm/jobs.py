"""Corpus jobs: functions of ``(spark, data_dir)`` that run an operator on a directory of tables."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from tastemill.llm import quality, token_files, warc
from tastemill.llm.collocations import find_collocations
from tastemill.llm.decontamination import find_contamination
from tastemill.llm.infilling import InfillingTransform
from tastemill.llm.jaccard_join import JaccardJoin
from tastemill.llm.lm_scoring import LanguageModel
from tastemill.llm.mixing import Mix, SourceMixer
from tastemill.llm.tables import read_table, tokenizer_file
from tastemill.llm.token_counts import UnigramVocabulary, count_tokens
from tastemill.llm.wrappers import extract_main_text
from tastemill.operators.ordering import number_rows
from tastemill.sources.storage import new_scratch_path, stage

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2

# Weights are assigned round-robin to sources in name order. The budget is a multiple of the
# corpus size, shared by all sources.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2
# One fold is held out from language model training.
FOLDS, HELD_OUT_FOLD = 7, 2


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document, using the ``PIECE_MODEL`` vocabulary as a unigram model."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file(PIECE_MODEL, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its source's target size and the words it adds to the mix."""
    documents = build_default_mix(read_table(spark, data_dir, "documents")).documents
    sampled_words = (col("copies") * col("size")).alias("taken")
    return documents.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on all folds but one."""
    docs = read_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    held_out = fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")
    model = LanguageModel.fit(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute perplexity under a model trained on trusted documents, and flag which to keep."""
    trusted_ids = quality.select_trusted_ids(read_table(spark, data_dir, "labels"))
    return quality.classify_quality(
        read_table(spark, data_dir, "documents"), trusted_ids
    )


def token_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and return an index of their contents."""
    return store_tokens(
        read_table(spark, data_dir, "documents"), out_dir, tokenizer_dir
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and hash the matched ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC files and return each page's record metadata."""
    path = out_dir or new_scratch_path(spark, "archives")
    responses = warc.to_response_records(read_table(spark, data_dir, "pages"))
    warc.write_archives(warc.deduplicate(responses), path)
    headers = stage(warc.read_archives(spark, path, payloads=False))
    return warc.resolve_revisits(headers).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language.

    ``a`` is the phrase count, and ``l`` and ``r`` are the counts of its left and right parts.
    """
    return find_collocations(read_table(spark, data_dir, "documents")).selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n",
        "score",
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's infilling split, with digests of the output and the restored text."""
    infilling = InfillingTransform()
    examples = infilling.transform(read_table(spark, data_dir, "documents"))
    return examples.select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(infilling.restore(col("output"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def build_default_mix(docs: DataFrame) -> Mix:
    """Build a source mix of ``docs`` using ``MIX_WEIGHTS``, ``MIX_BUDGET`` and ``MIX_EPOCHS``."""
    mixer = SourceMixer(docs)
    ranked, _ = number_rows(mixer.sources, [asc_nulls_last("source")], "rank")
    weight = get(lit(list(MIX_WEIGHTS)), (col("rank") % len(MIX_WEIGHTS)).cast("int"))
    weights = ranked.select("source", weight.alias("weight"))
    return mixer.mix(weights, MIX_BUDGET * mixer.total_size, MIX_EPOCHS)


def store_tokens(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` to token files and read back ``doc_id, start, n_tokens, ids_crc32, file``.

    ``out_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    tokenizer = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    encoding = token_files.TokenEncoding(tokenizer, END_ID, by_word=True)
    path = out_dir or new_scratch_path(docs.sparkSession, "tokens")
    stored = token_files.write_tokens(docs, path, encoding, metadata=["lang", "source"])
    stored = stored.withColumn(
        "ids_crc32", arrow_udf(_crc32_checksums, "bigint")("token_ids")
    )
    file_path = concat(lit(f"{path}/"), "place.file_name").alias("file")
    return token_files.with_start_offsets(stored).select(
        "doc_id", "start", "n_tokens", "ids_crc32", file_path
    )


def _crc32_checksums(lists: pa.Array) -> pa.Array:
    return pa.array(
        [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in lists], pa.int64()
    )

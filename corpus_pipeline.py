"""Five-stage pipeline that turns raw documents into token files.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last return rows of ``docs``
unmodified, preserving any extra columns regardless of their names. Every stage processes texts
without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.llm import jobs, quality
from tastemill.llm.decontamination import drop_contaminated
from tastemill.llm.jaccard_join import JaccardJoin
from tastemill.llm.tables import read_table
from tastemill.sources.storage import new_scratch_path, short_lived_scratch, write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that resemble those labelled high quality in the same language.

    Rows with a null or empty text or a null id are dropped. Rows that share an id are kept or
    dropped together. A null language is treated as its own group, and the threshold is inclusive.
    If there are no labels, no text is rejected on its quality score.
    """
    return quality.drop_low_quality(
        docs, quality.select_trusted_ids(read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Null and empty texts never count as duplicates and are kept. Rows with a null id are dropped.
    Among rows that share an id, the one whose text sorts first is kept.
    """
    return JaccardJoin(docs).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark.

    The filter depends only on the text, so duplicate rows are kept or dropped together. Null and
    empty texts are kept. If the benchmark is empty, all rows are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resample documents with the default source mix, so each appears zero, one or two times.

    If ``out_dir`` is set, the fair queuing order is written there as the table ``training_order``.
    A null source is treated as its own group, and null and empty texts have zero weight. Rows with
    the same id and source are sampled together. Ties in finish time are broken by source.
    """
    mix = jobs.build_default_mix(docs)
    if out_dir:
        write_table(mix.training_order(), out_dir, "training_order")
    return mix.apply(docs)


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids to ``tokens`` in ``out_dir`` and return an index of their locations.

    Duplicate rows are all written, and rows with a null id come first. A null or empty text is
    encoded as just the end-of-text token. Of the other columns, only language and source are kept,
    even when null.
    """
    return jobs.store_tokens(docs, out_dir and f"{out_dir}/tokens")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads the previous stage's Parquet output.

    ``out_dir`` must be a new directory. It receives one table per stage, plus ``tokens`` and
    ``training_order``, which ``token_files.sort_by_training_order`` combines.
    """
    docs = read_table(spark, sf_dir, "documents")
    base_dir = out_dir or new_scratch_path(spark, "corpus")
    for name, stage_fn in STAGES:
        stage_kwargs = (
            {"out_dir": base_dir}
            if stage_fn in (mix_sources, write_token_files)
            else {}
        )
        with short_lived_scratch():
            docs = write_table(
                stage_fn(spark, docs, sf_dir, **stage_kwargs), base_dir, name
            )
    return docs

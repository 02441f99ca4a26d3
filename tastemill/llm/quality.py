"""Filter documents by perplexity, with per-language thresholds calibrated on trusted text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log10,
    row_number,
    when,
    xxhash64,
)

from tastemill.config import require
from tastemill.functions.draws import random_key
from tastemill.llm.joins import filter_documents
from tastemill.llm.kneser_ney import KneserNeyModel
from tastemill.operators.joins import lookup_join
from tastemill.sources.storage import stage

# Quantiles come from a histogram with this many bins per power of ten, so they are within 0.25%.
_BINS_PER_DECADE = 1000
# The scale of a language's upper tail is the mean excess over the _TAIL_START quantile. A pseudo-
# observation _PRIOR_EXCESS bins above it keeps the scale positive even for a single document.
_TAIL_START, _PRIOR_EXCESS = 0.75, 100


@dataclass(frozen=True)
class QualitySettings:
    """The n-gram ``order``, and the ``quantile`` of trusted documents the filter should accept.

    The model is fitted on a seeded sample of up to half of each language's trusted documents,
    capped at ``max_training_documents`` in total. The rest are held out to calibrate thresholds.
    """

    order: int = 3
    quantile: float = 0.995
    max_training_documents: int = 2000
    seed: int = 0

    def __post_init__(self) -> None:
        require(0 < self.quantile < 1, "the quantile must lie between 0 and 1")


def select_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labelled as good quality and not labelled as toxic."""
    is_trusted = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    return labels.filter(is_trusted).select("doc_id")


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return ``doc_id, lang, n_tokens, perplexity, threshold, keep`` for each document.

    A document is kept if its perplexity under a Kneser-Ney model of the ``trusted_ids`` texts is at
    most the threshold: the configured quantile over held-out trusted documents in its language,
    plus a margin that widens for smaller samples. Null is treated as a regular language. Only
    languages without trusted documents fall back to the threshold pooled over all languages. With
    no trusted documents at all, the threshold is null and rejects nothing.

    Null and empty texts count as one token and are rejected. Long texts are not truncated. Rows
    with the same ``doc_id``, including null, form one document with their minimum ``lang``, so
    duplicating a row does not change its perplexity. Other columns are ignored regardless of name,
    and empty input yields an empty result.
    """
    agg_exprs = F.min("lang").alias("lang"), count("*").alias("n_texts")
    doc_langs = stage(docs.groupBy("doc_id").agg(*agg_exprs)).withColumn(
        "language", xxhash64("lang")
    )
    trusted_docs = stage(
        doc_langs.join(trusted_ids.select("doc_id"), "doc_id", "left_semi")
    )
    train_ids = stage(_sample_training_ids(trusted_docs, settings))
    texts = (
        filter_documents(docs.select("doc_id", "text"), train_ids)
        .select("text")
        .distinct()
    )

    scores = KneserNeyModel.fit(texts, settings.order).score(docs)
    join_condition = col("doc_id").eqNullSafe(col("id"))
    scored = stage(
        scores.join(doc_langs.withColumnRenamed("doc_id", "id"), join_condition)
    )
    holdout = scored.join(trusted_docs, "doc_id", "left_semi").join(
        train_ids, "doc_id", "left_anti"
    )
    lang_thresholds, pooled_threshold = _compute_thresholds(holdout, settings.quantile)
    threshold = coalesce("threshold", lit(pooled_threshold).cast("double"))
    has_words = col("n_tokens") > col("n_texts")
    keep = has_words & coalesce(col("perplexity") <= threshold, lit(True))
    return lookup_join(scored, lang_thresholds, "language").select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        threshold.alias("threshold"),
        keep.alias("keep"),
    )


def drop_low_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return the rows that pass ``classify_quality``, unchanged. Null ids are dropped."""
    return filter_documents(
        docs, classify_quality(docs, trusted_ids, settings).filter("keep")
    )


def _sample_training_ids(
    trusted_docs: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Sample training ids, holding out at least half of each language for its threshold."""
    sort_keys = random_key(settings.seed, "quality", "doc_id"), "doc_id"
    sampled = trusted_docs.orderBy(*sort_keys).limit(settings.max_training_documents)
    rank = row_number().over(Window.partitionBy("language").orderBy(*sort_keys))
    ranked = sampled.withColumn("rank", rank).join(
        trusted_docs.groupBy("language").count(), "language"
    )
    return ranked.filter(2 * col("rank") <= col("count")).select("doc_id")


def _compute_thresholds(
    scored: DataFrame, quantile: float
) -> tuple[DataFrame, float | None]:
    """Return ``language, threshold`` for each language in ``scored``, and the pooled threshold."""
    bin_idx = ceil(log10("perplexity") * _BINS_PER_DECADE).alias("level")
    histogram = stage(scored.groupBy("language", bin_idx).agg(count("*").alias("n")))
    pooled_bins = histogram.withColumn("language", lit(0)).groupBy("language", "level")
    pooled = _quantile_upper_bounds(
        stage(pooled_bins.agg(F.sum("n").alias("n"))), quantile
    ).first()
    return (
        stage(_quantile_upper_bounds(histogram, quantile)),
        pooled and pooled["threshold"],
    )


def _quantile_upper_bounds(histogram: DataFrame, quantile: float) -> DataFrame:
    """Estimate per ``language`` the ``threshold`` that accepts ``quantile`` of new documents.

    A new document exceeds the k-th smallest of n with probability (n + 1 - k) / (n + 1), which for
    small samples is far above 1 - quantile. The margin corrects for this by extrapolating an
    exponential tail of log perplexities, and vanishes as n grows.
    """
    lang_window = Window.partitionBy("language")
    n = col("n")
    bin_idx = col("level")
    counts = histogram.withColumns(
        {
            "so_far": F.sum(n).over(lang_window.orderBy(bin_idx)),
            "all": F.sum(n).over(lang_window),
        }
    )
    total = col("all")

    def find_quantile_bin(fraction: float) -> Column:
        return F.min(when(col("so_far") >= fraction * total, bin_idx))

    counts = counts.withColumn(
        "excess", bin_idx - find_quantile_bin(_TAIL_START).over(lang_window)
    )
    tail_count = when(col("excess") > 0, n).otherwise(0)
    tail_scale = (F.sum(tail_count * col("excess")) + _PRIOR_EXCESS) / (
        F.sum(tail_count) + 1
    )
    exceedance_prob = (total + 1 - ceil(quantile * total)) / (total + 1)
    margin = tail_scale * greatest(log(exceedance_prob / (1 - quantile)), lit(0.0))
    threshold = F.pow(10.0, (find_quantile_bin(quantile) + margin) / _BINS_PER_DECADE)
    return (
        counts.groupBy("language", "all").agg(threshold.alias("threshold")).drop("all")
    )

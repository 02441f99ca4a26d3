"""Find and rank collocations per language: phrases that occur far more often than by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    desc,
    explode,
    expr,
    isnull,
    lit,
    size,
    split,
    struct,
)

from tastemill.llm.word_graph import WordGraph
from tastemill.operators.blocks import hash_bucket
from tastemill.operators.joins import lookup_join
from tastemill.operators.ordering import top_k
from tastemill.session import parallelism
from tastemill.sources.storage import stage

MAX_WORDS, MIN_COUNT, PER_LANGUAGE = 5, 100, 2000
SCORE_SCALE = 1000

# Number of partial top-k results that one task merges at each level of the per-language ranking.
_FAN_IN = 64


def find_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    per_language: int = PER_LANGUAGE,
    nested_percent: int = 100,
) -> DataFrame:
    """Rank the top ``per_language`` phrases in ``lang, text`` rows, scored by ``score_phrases``.

    Text is ASCII-lowercased, split into segments at ``.,;:!?`` and line breaks, and then split into
    words at spaces and tabs. Candidates have 2 to ``max_words`` words and occur at least
    ``min_count`` times within segments, including overlaps. ``rank`` starts at 1 and orders by
    descending score, then descending count, then the phrase's UTF-8 bytes.

    A null language becomes ``und``. Null and empty texts have no words, long texts are not
    truncated, and duplicate rows are all counted. Other columns are ignored regardless of name.
    Empty input and languages without candidates produce no rows.
    """
    scored = score_phrases(WordGraph.build(docs, max_words, min_count), nested_percent)
    sort_order = [desc("score"), desc("count"), "phrase"]
    n_groups = parallelism(docs.sparkSession)
    while n_groups > 1:
        bucketed = scored.withColumn("group", hash_bucket(n_groups, "phrase"))
        scored = top_k(bucketed, ["lang", "group"], sort_order, per_language).select(
            scored.columns
        )
        n_groups //= _FAN_IN
    return top_k(scored, ["lang"], sort_order, per_language)


def score_phrases(graph: WordGraph, nested_percent: int = 100) -> DataFrame:
    """Return ``lang, phrase, count, left_count, right_count, n, score`` for the graph's phrases.

    Each two-way split of a phrase scores ``floor(1000 * count * n / (left_count * right_count))``,
    in exact arithmetic. The phrase takes its lowest-scoring split, the first one on ties. A phrase
    is dropped if it is nested in a longer one with at least ``nested_percent`` of its count.
    """
    counts = stage(graph.phrase_counts().withColumn("key", _phrase_key(col("phrase"))))
    phrases = counts.withColumn("size", size(split("phrase", " "))).filter("size > 1")
    splits = _drop_nested_phrases(phrases, nested_percent).select(
        "lang", "phrase", "count", "size", expr("explode(sequence(1, size - 1)) AS cut")
    )
    join_keys = {
        "left": _phrase_key(_words(col("cut"))),
        "right": _phrase_key(_words(expr("cut - size"))),
    }
    splits = lookup_join(
        stage(splits.withColumns(join_keys)), graph.totals, "lang", count="n"
    )
    for side in join_keys:
        side_counts = counts.selectExpr(f"key AS {side}", f"count AS {side}_count")
        splits = lookup_join(splits, side_counts, side, "inner", costly=True).drop(side)
    denominator = "CAST(left_count AS DECIMAL(19)) * right_count"
    score = expr(
        f"({SCORE_SCALE} * CAST(count AS DECIMAL(19)) * n) div ({denominator}) AS score"
    )
    min_split = F.min(struct(score, "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    scored = splits.groupBy("lang", "phrase", "count", "n").agg(min_split)
    return scored.select(
        "lang",
        "phrase",
        "count",
        "weakest.left_count",
        "weakest.right_count",
        "n",
        "weakest.score",
    )


def _drop_nested_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases nested in a longer one that has at least ``percent`` of their count.

    Extending a phrase never increases its count, so checking phrases one word longer is enough.
    """
    prefix_and_suffix = array(_words(expr("size - 1")), _words(expr("1 - size")))
    subphrases = phrases.filter("size > 2").select(
        "lang", "count", explode(prefix_and_suffix).alias("inner")
    )
    longer_counts = subphrases.groupBy(_phrase_key(col("inner")).alias("key")).agg(
        F.max("count").alias("longer")
    )
    is_nested = 100 * col("longer") >= percent * col("count")
    return phrases.join(longer_counts, "key", "left").filter(
        isnull("longer") | ~is_nested
    )


def _words(n: Column) -> Column:
    """Return the first ``n`` words of ``phrase``, or the last ``-n`` if ``n`` is negative."""
    return call_function("substring_index", col("phrase"), lit(" "), n)


def _phrase_key(phrase: Column) -> Column:
    """Build a join key from the phrase and ``lang``, delimited by a tab, which no phrase contains."""
    return concat(phrase, lit("\t"), col("lang"))

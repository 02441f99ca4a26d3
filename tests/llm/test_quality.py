import math
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.functions.draws import random_key
from tastemill.llm import jobs
from tastemill.llm.kneser_ney import KneserNeyModel, estimate_discounts
from tastemill.llm.quality import (
    QualitySettings,
    classify_quality,
    drop_low_quality,
    select_trusted_ids,
)
from tests.helpers import read_pandas, collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    disable_broadcast_joins,
    prose,
    table,
    with_clashing_columns,
    words_of,
)


class ReferenceNgramModel:
    """Reference implementation of the standard Kneser-Ney recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(gram for text in texts for gram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(gram[1:] for gram in self.counts[length + 1])

    def grams(self, text):
        tokens = [
            indexed_word
            for _, run in groupby(words_of(text))
            for indexed_word in enumerate(run)
        ]
        tokens = ["start"] * (self.order - 1) + tokens + ["end"]
        return list(zip(*[tokens[offset:] for offset in range(self.order)]))

    def probability(self, gram):
        if not gram:
            return 1 / (len(self.counts[1]) + 1)
        counts = self.counts[len(gram)]
        lower_order_prob = self.probability(gram[1:])
        discounts = [0, *estimate_discounts(Counter(counts.values()))]
        context_counts = [
            count for other, count in counts.items() if other[:-1] == gram[:-1]
        ]
        backoff_mass = sum(discounts[min(count, 3)] for count in context_counts)
        discounted_count = counts[gram] - discounts[min(counts[gram], 3)]
        return (
            (discounted_count + backoff_mass * lower_order_prob) / sum(context_counts)
            if context_counts
            else lower_order_prob
        )


def make_skewed_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(n_words))


def test_discounts_match_hand_computed_values():
    assert estimate_discounts({1: 8, 2: 4, 3: 2, 4: 1}) == [0.5, 1.25, 2.0]
    assert estimate_discounts({1: 3}) == (0.5, 1.0, 1.5)


@pytest.mark.parametrize(("order", "max_hot_keys"), [(2, 10_000), (3, 20), (4, 0)])
def test_scores_match_reference_model(spark, order, max_hot_keys):
    disable_broadcast_joins(spark)
    training_texts = [None, *[make_skewed_text(seed, 40) for seed in range(30)]]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        training_texts[1],
        *[make_skewed_text(seed, 25) for seed in range(100, 104)],
    ]
    reference = ReferenceNgramModel(training_texts, order)
    context = reference.grams(training_texts[1])[5][:-1]
    vocabulary = [*reference.counts[1], ("unknown",)]
    assert sum(
        reference.probability(context + word) for word in vocabulary
    ) == pytest.approx(1)

    model = KneserNeyModel.fit(documents(spark, training_texts), order)
    scores = collect_sorted_rows(model.score(documents(spark, texts), max_hot_keys))
    for text, (_, *actual) in zip(texts, scores, strict=True):
        log_probs = [
            math.log10(reference.probability(gram)) for gram in reference.grams(text)
        ]
        assert actual == pytest.approx(
            [len(log_probs), sum(log_probs), 10 ** -np.mean(log_probs)]
        )


def test_thresholds_match_perplexity_quantiles_of_held_out_trusted_documents(spark):
    settings = QualitySettings(quantile=0.8)
    doc_counts = {"en": 400, "de": 200}
    languages = [lang for lang, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, make_skewed_text(n, 40 if lang == "en" else 8), lang, None, None)
        for n, lang in enumerate(languages)
    ]
    docs = table(spark, "documents", rows)
    sampling_key = random_key(settings.seed, "quality", "doc_id")
    result = classify_quality(docs, docs, settings).orderBy(sampling_key).toPandas()
    for lang, group in result.groupby("lang"):
        held_out = np.sort(group.perplexity.to_numpy()[doc_counts[lang] // 2 :])
        rank = math.ceil(0.8 * len(held_out))
        tail_start = math.ceil(0.75 * len(held_out))
        tail_scale = np.mean(
            [0.1, *np.log10(held_out[tail_start:] / held_out[tail_start - 1])]
        )
        margin = tail_scale * math.log((1 - rank / (len(held_out) + 1)) / 0.2)
        expected = held_out[rank - 1] * 10**margin
        assert group.threshold.unique() == pytest.approx([expected], rel=0.004)
        assert (group.keep == (group.perplexity <= group.threshold)).all()


def test_each_language_has_its_own_threshold(spark):
    vocab_sizes = {"plain": 30, "rich": 300, None: 100}
    rows = [
        (i, prose(i, 60, vocab_sizes[lang]), lang, None, 0)
        for i, lang in enumerate([*vocab_sizes] * 200)
    ]
    docs = table(spark, "documents", rows)
    settings = QualitySettings(2, 0.9, max_training_documents=60)
    by_lang = (
        classify_quality(docs, docs, settings).toPandas().fillna("none").groupby("lang")
    )
    assert by_lang.threshold.nunique().max() == 1
    assert by_lang.threshold.max()["plain"] < by_lang.threshold.max()["rich"] / 2
    assert by_lang.keep.mean()[["plain", "rich"]].between(0.89, 0.94).all()


def test_keeps_clean_documents_in_language_with_one_percent_of_labels(spark):
    common = [(i, prose(i, 60, 30), "common", None, 0) for i in range(1980)]
    rare = [
        (i, prose(i, 60, 150).replace("w", "v"), "rare", None, 0)
        for i in range(1980, 2200)
    ]
    # Synthetic junk documents whose words are out of vocabulary for both languages.
    junk = [
        (i, prose(i, 60).replace("w", "x"), "rare", None, 0) for i in range(2200, 2220)
    ]
    docs = table(spark, "documents", common + rare + junk)
    result = (
        classify_quality(docs, docs.filter("doc_id < 2000"))
        .toPandas()
        .sort_values("doc_id")
    )
    keep_mask = result.keep.to_numpy()
    assert (
        keep_mask[:1980].mean() > 0.99
        and keep_mask[2000:2200].mean() > 0.98
        and not keep_mask[2200:].any()
    )


def test_only_languages_without_trusted_documents_share_a_threshold(spark):
    languages = ["many"] * 40 + ["one", "two", "two", None, "none", "neither"]
    rows = [
        (i, prose(i, 60, 30 + i), lang, None, 0) for i, lang in enumerate(languages)
    ]
    docs = table(spark, "documents", rows)
    thresholds = dict(
        classify_quality(docs, docs.filter("doc_id < 44"))
        .select("lang", "threshold")
        .collect()
    )
    assert (
        thresholds["none"] == thresholds["neither"] > 1
        and len(set(thresholds.values())) == 5
    )


def test_handles_edge_case_rows_without_trusted_documents(spark):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "no id"], [*range(7), 6, 8, 9, None])
    )
    labels = table(
        spark,
        "labels",
        [(3, 1, 1), (4, None, 0), (5, 0, 0), (99, 1, None), (None, 1, 0)],
    )
    assert collect_sorted_rows(select_trusted_ids(labels)) == [(None,), (99,)]
    docs = docs.union(docs)
    assert collect_sorted_rows(
        drop_low_quality(docs, select_trusted_ids(labels))
    ) == collect_sorted_rows(docs.filter("doc_id > 2"))
    assert classify_quality(documents(spark, []), select_trusted_ids(labels)).isEmpty()


def test_duplicate_rows_do_not_change_perplexity(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "twice, one"], [*range(10), None])
    model = KneserNeyModel.fit(docs)
    original_scores, duplicated_scores = (
        model.score(df).select("doc_id", F.round("perplexity", 4))
        for df in (docs, docs.union(docs))
    )
    assert (
        collect_sorted_rows(original_scores) == collect_sorted_rows(duplicated_scores)
        and original_scores.count() == 11
    )


def test_job_keeps_high_quality_documents_and_rejects_junk(spark, medium_dir):
    result = jobs.quality_scores(spark, medium_dir).toPandas()
    keep_rates = (
        result.merge(read_pandas(medium_dir, "labels")).groupby("quality").keep.mean()
    )
    assert len(result) == len(read_pandas(medium_dir, "documents"))
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1 and result.keep.mean() > 0.8

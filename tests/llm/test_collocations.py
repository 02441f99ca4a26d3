import random
import re
from collections import Counter

import numpy as np
import pytest

from tastemill.llm import jobs
from tastemill.llm.collocations import find_collocations, score_phrases
from tastemill.llm.jobs_sql import TOP_COLLOCATIONS
from tastemill.llm.sieve import FrequentHashFilter
from tastemill.llm.tables import read_table
from tastemill.llm.word_graph import WordGraph
from tastemill.llm.words import Words
from tastemill.sources.tables import create_small_df
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    disable_broadcast_joins,
    prose,
    query,
    with_clashing_columns,
)


def corpus(seed=0):
    rng = random.Random(seed)
    fragments = [*"abcÉéA,.\v😀", "x y z w v u t", "y z", "p\tq", "r\x1cs"]
    rows = [
        (
            rng.choice(["en", "und", None, "d e"]),
            " ".join(rng.choices(fragments, k=60)) + f" w{n}",
        )
        for n in range(60)
    ]
    return rows + [("fr", text) for text in EDGE_CASE_TEXTS] + [("fr", "ha " * 30)]


def compute_expected_counts(rows, max_words):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", clause))
            totals[lang] += len(words)
            counts.update((lang, phrase) for phrase in within(words, max_words))
    return counts, totals


def within(words, max_words):
    sizes = range(1, max_words + 1)
    return [
        words[start : start + n] for n in sizes for start in range(len(words) - n + 1)
    ]


def compute_expected_ranking(rows, max_words, min_count, top_k, nested_percent):
    counts, totals = compute_expected_counts(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    nested = {
        (lang, subphrase)
        for (lang, words), count in candidates.items()
        for subphrase in within(words, len(words) - 1)
        if 100 * count >= nested_percent * counts[lang, subphrase]
    }
    scored = []
    for lang, words in candidates.keys() - nested:
        count, total = counts[lang, words], totals[lang]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 1000 * count * total // (split[0] * split[1])
        )
        scored.append(
            (
                lang,
                " ".join(words),
                count,
                left,
                right,
                total,
                1000 * count * total // (left * right),
            )
        )
    ranks, ranked = Counter(), []
    for row in sorted(scored, key=lambda row: (-row[-1], -row[2], row[1].encode())):
        ranks[row[0]] += 1
        ranked += [(*row, ranks[row[0]])] * (ranks[row[0]] <= top_k)
    return sorted(ranked)


def make_docs_df(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, "lang string, text string", rows)
    )


@pytest.mark.parametrize(
    "fits, settings",
    [(True, (5, 3, 2000, 100)), (False, (4, 2, 40, 60)), (True, (2, 9, 5, 100))],
)
def test_ranking_matches_brute_force(spark, fits, settings):
    if not fits:
        disable_broadcast_joins(spark)
    actual = collect_sorted_rows(
        find_collocations(make_docs_df(spark, corpus()), *settings)
    )
    assert actual and actual == compute_expected_ranking(corpus(), *settings)


@pytest.mark.parametrize("bitmap_words", [1, 8, 1 << 16])
def test_phrase_counts_are_exact_despite_filter_false_positives(spark, bitmap_words):
    graph = WordGraph.build(make_docs_df(spark, corpus(1)), 4, 12, bitmap_words)
    counts, totals = compute_expected_counts(corpus(1), 4)
    frequent = [
        (lang, " ".join(words), n) for (lang, words), n in counts.items() if n >= 12
    ]
    assert collect_sorted_rows(graph.phrase_counts()) == sorted(frequent)
    assert collect_sorted_rows(graph.totals) == sorted(totals.items())


def test_repeated_passage_forms_one_path_split_at_branch_points(spark):
    passage = [f"p{n}" for n in range(40)]
    texts = [" ".join(passage)] * 3 + ["a b c d e f g"] * 3 + ["z c d", "la " * 9]
    assert collect_sorted_rows(
        WordGraph.build(documents(spark, texts), 3, 3).paths.drop("lang")
    ) == [([*"abcd"], 3), ([*"cdefg"], 3), (["la"] * 3, 7), (passage, 3)]


def test_scores_are_exact_beyond_64_bits(spark):
    count = 3 * 10**14 + 1
    left = 10**15 + 7
    right = 9 * 10**14 + 3
    total = 3 * 10**16 + 209
    word_counts = [("en", "x", left), ("en", "y", right)]
    graph = WordGraph(
        2,
        create_small_df(
            spark,
            "lang string, words array<string>, count bigint",
            [("en", [*"xy"], count)],
        ),
        create_small_df(spark, "lang string, phrase string, count bigint", word_counts),
        create_small_df(spark, "lang string, n bigint", [("en", total)]),
    )
    assert (
        score_phrases(graph).first().score
        == 1000 * count * total // (left * right)
        == 9999
    )


@pytest.mark.parametrize("texts", [[], [None, "", ". ,"], ["too few words"]])
def test_returns_no_rows_without_candidates(spark, texts):
    assert find_collocations(documents(spark, texts)).isEmpty()


def test_hash_filter_passes_frequent_keys_and_rejects_rare_keys(spark):
    docs = documents(
        spark, ["often " * 1500, "split " * 1000, "split " * 500, prose(0, 9000)]
    )

    def hash_words(batch):
        return Words.of(batch["text"]).hashes()

    keys, counts = np.unique(hash_words(docs.toArrow()), return_counts=True)
    passed = FrequentHashFilter.fit(docs.repartition(3), hash_words, 1500).passes(keys)
    assert list(passed) == list(counts >= 1500)


def test_job_matches_reference_sql(spark, medium_dir):
    expected = query(
        TOP_COLLOCATIONS, documents=read_table(spark, medium_dir, "documents")
    )
    assert len(expected)
    assert_same_rows(jobs.top_collocations(spark, medium_dir), expected)

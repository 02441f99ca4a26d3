import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import jobs, segments
from tastemill.llm.components import connected_components
from tastemill.llm.jaccard_join import JaccardJoin
from tastemill.llm.jobs_sql import NEAR_DUPLICATE_GROUPS
from tastemill.llm.segment_index import build_segment_index
from tastemill.llm.tables import read_table
from tastemill.sources.tables import create_small_df
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    disable_broadcast_joins,
    prose,
    query,
    with_clashing_columns,
    words_of,
)


def make_near_duplicate_texts():
    """Generate edited copies above and below the similarity threshold, a chain of overlapping
    texts, texts with shared boilerplate, and short texts.
    """
    rng, texts = random.Random(0), []
    for seed, length in enumerate([9, 14, 30, 60, 64, 100, 150]):
        for _ in range(25):
            words = prose(seed, length).split()[
                : length - rng.randrange(1 + length // 5)
            ]
            for _ in range(rng.randrange(1 + length // 30)):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
            texts.append(" ".join(words))
    texts += [
        " ".join(prose("chain", 400).split()[start : start + 100])
        for start in range(0, 300, 9)
    ]
    texts += [f"{prose('shared', 80)} {prose(n + 99, n)}" for n in range(1, 50)]
    texts += [
        "a b c",
        "A  b\nc",
        "a b",
        "a b c d",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    rng.shuffle(texts)
    return texts


def get_shingles(text):
    words = words_of(text)
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 400),
    st.floats(0, 0.5),
    st.sampled_from(["0.5", "0.8", "0.93", "1"]),
    st.integers(0),
)
def test_pair_at_threshold_shares_posting_list_for_any_costs(
    n_common, smaller_share, threshold, seed
):
    threshold, rng = Fraction(threshold), np.random.default_rng(seed)
    n_different = int(n_common / threshold) - n_common
    n_smaller_only = int(n_different * smaller_share)
    elements = rng.integers(2**64, size=n_common + n_different, dtype=np.uint64)

    def get_posting_lists(shingles):
        signatures, slots = segments.entries(shingles, threshold)
        is_full_segment = slots & segments.DELETION == 0
        costs = 10 ** rng.integers(9, size=slots.max() + 1)[slots >> segments.FLAG_BITS]
        return segments.choose_posting_lists(
            len(shingles), signatures, slots, costs, costs * is_full_segment, threshold
        )

    (probes, _), (_, posting_lists) = get_posting_lists(
        elements[n_smaller_only:]
    ), get_posting_lists(elements[: n_smaller_only + n_common])
    assert set(probes) & set(posting_lists)


def test_probe_selection_avoids_boilerplate(spark):
    texts = [f"{prose('shared', 60)} {prose(n, 80)}" for n in range(500)]
    index_df = build_segment_index(
        documents(spark, texts).select("doc_id", "text"), 0, 5, Fraction(4, 5)
    )
    assert (
        index_df.filter("size(probes) > 0").count()
        < 5
        < index_df.filter("size(lists) > 0").count()
    )


@pytest.mark.parametrize("tile_shingles", [300, 1_000_000])
def test_components_match_brute_force(spark, tile_shingles):
    if tile_shingles == 300:
        disable_broadcast_joins(spark)
    docs = documents(spark, make_near_duplicate_texts())
    components_df = JaccardJoin(docs, tile_shingles=tile_shingles).components()
    assert_same_rows(components_df, query(NEAR_DUPLICATE_GROUPS, documents=docs))


@pytest.mark.parametrize(("threshold", "rows_per_batch"), [(0.8, 2), (0.6, 10_000)])
def test_finds_all_similar_pairs_of_distinct_texts(spark, threshold, rows_per_batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    texts = make_near_duplicate_texts()
    shingles = {texts.index(text): get_shingles(text) for text in texts}
    scored_pairs = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in combinations(shingles, 2)
    ]
    pairs_df = JaccardJoin(
        documents(spark, texts), threshold, tile_shingles=2000
    ).pairs()
    assert collect_sorted_rows(pairs_df) == [
        pair for pair in scored_pairs if pair[2] >= threshold
    ]


def test_handles_edge_case_texts_and_null_or_duplicate_ids(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{LONG_TEXT} and more",
        "no id",
        "zz second text of an id",
        "one",
    ]
    docs = with_clashing_columns(documents(spark, texts, [*range(11), None, 8, 4]))
    join = JaccardJoin(docs)
    expected = query(NEAR_DUPLICATE_GROUPS, documents=documents(spark, texts[:11]))
    assert_same_rows(join.components(), expected)
    assert [n for _, n in collect_sorted_rows(join.link_counts())] == [
        0,
        0,
        0,
        1,
        1,
        0,
        1,
        1,
        0,
        1,
        1,
    ]
    assert collect_sorted_rows(join.survivors()) == collect_sorted_rows(
        docs.limit(10).filter("doc_id NOT IN (4, 7)")
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(documents(spark, [])).survivors().isEmpty()


def test_job_matches_reference_sql(spark, medium_dir):
    expected = query(
        NEAR_DUPLICATE_GROUPS, documents=read_table(spark, medium_dir, "documents")
    )
    assert_same_rows(jobs.near_duplicate_groups(spark, medium_dir), expected)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(900, leaf) for leaf in range(300, 900)],
        (7, 7),
        (999, 999),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in range(301, 901)
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_small_df(spark, "a bigint, b bigint", edges))
        )
        == expected
    )

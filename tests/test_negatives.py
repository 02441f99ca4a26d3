import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tastemill.functions.draws import permute_indices
from tastemill.jobs import datasets
from tastemill.operators import eligibility
from tastemill.operators.blocks import BLOCK_ROWS_SETTING
from tastemill.operators.features import label_ratings
from tastemill.operators.negatives import NegativePool, PoolTooSmallError, balance
from tastemill.sources.tables import read_table
from tests.helpers import (
    assert_counts_within_tolerance,
    force_blocked_execution,
    read_pandas,
    collect_sorted_rows,
    table,
    write_rows,
)

MOVIES = [
    (1, "Orbit Run (1977)", "Action|SciFi"),
    (2, "Orbit Run II (1980)", "Action|SciFi"),
    (3, "Night, Day (1999)", "Drama"),
    (4, "Small Talk (2001)", "Comedy"),
    (5, "Long Winter (1994)", "Drama|Comedy"),
    (6, "Never Rated (2000)", None),
]
RATINGS = [
    (10, 1, 5, 0),
    (10, 2, 4, 1),
    (20, 1, 3, 2),
    (20, 5, 2, 3),
    (30, 3, 4, 4),
    (30, 4, 5, 9),
]


class BruteForcePool:
    """Reference implementation that enumerates every user's negative candidates."""

    def __init__(self, data_dir, strategy):
        ratings = read_pandas(data_dir, "ratings")
        movies = read_pandas(data_dir, "movies")
        genres = movies.set_index("item_id").genres.dropna()
        tags = {
            item: set(genres.get(item, "").split("|")) - {""}
            for item in set(ratings.item_id)
        }
        self.n_items = len(tags)
        self.n_rows = ratings.user_id.value_counts().to_dict()
        self.choices = {}
        self.fallback = {}
        self.sizes = {}
        for user, user_ratings in ratings.groupby("user_id"):
            profile_ratings = {
                "dissimilar": user_ratings,
                "dissimilar_to_liked": user_ratings[user_ratings.rating >= 3],
            }
            profile = set().union(
                *map(tags.get, profile_ratings.get(strategy, user_ratings[:0]).item_id)
            )
            unseen = tags.keys() - set(user_ratings.item_id)
            dissimilar = {item for item in unseen if tags[item].isdisjoint(profile)}
            self.fallback[user], self.choices[user] = (
                not dissimilar,
                dissimilar or unseen,
            )
            self.sizes[user] = len(dissimilar) or min(len(user_ratings), len(unseen))

    def check(self, samples, n):
        """Assert ``samples`` has n distinct pool pairs, proportionally spread by user and item."""
        pairs = set(zip(samples.user_id, samples.item_id))
        assert len(samples) == len(pairs) == n
        assert all(item in self.choices[user] for user, item in pairs)
        sampling_rate = n / sum(self.sizes.values())
        user_counts = Counter(samples.user_id)
        expected_item_counts = Counter()
        for user, candidates in self.choices.items():
            assert abs(user_counts[user] - sampling_rate * self.sizes[user]) < 1
            expected_item_counts.update(
                {
                    item: sampling_rate * self.sizes[user] / len(candidates)
                    for item in candidates
                }
            )
        assert_counts_within_tolerance(Counter(samples.item_id), expected_item_counts)


def make_small_tables(spark):
    return label_ratings(table(spark, "ratings", RATINGS)), table(
        spark, "movies", MOVIES
    )


def test_candidates_match_expected_pairs_per_strategy(spark):
    tables = make_small_tables(spark)
    dissimilar = [(10, 3), (10, 4), (10, 5), (30, 1), (30, 2)]
    assert collect_sorted_rows(NegativePool(*tables).candidates()) == dissimilar
    dissimilar_to_liked = collect_sorted_rows(
        NegativePool(*tables, "dissimilar_to_liked").candidates()
    )
    assert dissimilar_to_liked == sorted([*dissimilar, (20, 3), (20, 4)])
    unseen = collect_sorted_rows(NegativePool(*tables, "uniform").candidates())
    assert unseen == sorted([*dissimilar_to_liked, (20, 2), (30, 5)])


def test_draw_allows_full_pool_and_rejects_larger_samples(spark):
    tables = make_small_tables(spark)
    pool = NegativePool(*tables)
    sample_counts = Counter(
        (row.user_id, row.fallback) for row in pool.draw(7).distinct().collect()
    )
    assert sample_counts == {(10, False): 3, (20, True): 2, (30, False): 2}
    assert pool.draw(-3).isEmpty()
    with pytest.raises(PoolTooSmallError, match="8 negatives .* only 7"):
        pool.draw(8)


def test_also_seen_pairs_are_excluded_without_affecting_profiles(spark):
    tables = make_small_tables(spark)
    also_seen_df = table(
        spark, "ratings", [(10, 3, 5, 0), (99, 1, 5, 0), (30, 6, 5, 0)]
    )
    pool = NegativePool(*tables, also_seen=also_seen_df)
    assert collect_sorted_rows(pool.candidates()) == [
        (10, 4),
        (10, 5),
        (30, 1),
        (30, 2),
    ]


@pytest.mark.parametrize(("threshold", "n_rows", "n_added"), [(3, 10, 4), (5, 4, 0)])
def test_balance_adds_or_drops_negatives(spark, threshold, n_rows, n_added):
    tables = make_small_tables(spark)
    result = balance(
        label_ratings(table(spark, "ratings", RATINGS), threshold), tables[1]
    ).toPandas()
    assert (len(result), result.label.sum(), (~result.observed).sum()) == (
        n_rows,
        n_rows / 2,
        n_added,
    )
    assert set(result.epoch_s) <= {0, 1, 2, 3, 4, 9}


def test_balance_preserves_already_balanced_classes(spark):
    tables = make_small_tables(spark)
    labeled_df = label_ratings(
        table(spark, "ratings", [(1, 1, 5, 0), (2, 2, None, None)])
    )
    assert collect_sorted_rows(balance(labeled_df, tables[1])) == [
        (1, 1, 0, 1, True),
        (2, 2, None, 0, True),
    ]


@pytest.mark.parametrize("strategy", ["dissimilar", "dissimilar_to_liked", "uniform"])
def test_sampling_across_many_item_blocks(spark, odd_dir, strategy):
    force_blocked_execution(spark)
    spark.conf.set(
        "spark.sql.execution.arrow.useLargeVarTypes", strategy == "dissimilar"
    )
    labeled_df = label_ratings(read_table(spark, odd_dir, "ratings"))
    samples = (
        NegativePool(labeled_df, read_table(spark, odd_dir, "movies"), strategy)
        .draw(900)
        .toPandas()
    )
    reference_pool = BruteForcePool(odd_dir, strategy)
    reference_pool.check(samples, 900)
    assert list(samples.fallback) == [
        reference_pool.fallback[user] for user in samples.user_id
    ]


def test_balance_is_independent_of_row_order_partitioning_and_batching(spark, odd_dir):
    labeled_df = label_ratings(read_table(spark, odd_dir, "ratings"))
    movies_df = read_table(spark, odd_dir, "movies")
    reordered_df = labeled_df.repartition(5, "item_id").sortWithinPartitions("epoch_s")
    expected = collect_sorted_rows(balance(labeled_df, movies_df))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    spark.conf.set("spark.sql.execution.arrow.useLargeVarTypes", "true")
    assert collect_sorted_rows(balance(reordered_df, movies_df)) == expected


@pytest.mark.parametrize("strategy", ["dissimilar", "dissimilar_to_liked"])
def test_block_size_does_not_affect_negatives_or_timestamps(spark, odd_dir, strategy):
    labeled_df = label_ratings(read_table(spark, odd_dir, "ratings"))
    movies_df = read_table(spark, odd_dir, "movies")
    expected = collect_sorted_rows(balance(labeled_df, movies_df, strategy))
    spark.conf.set(BLOCK_ROWS_SETTING, "11")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    assert collect_sorted_rows(balance(labeled_df, movies_df, strategy)) == expected


@pytest.mark.parametrize("share", [0.1, 0.4, 2 / 3, 0.9])
def test_large_samples_are_uniform_across_item_id_residues(spark, tmp_path, share):
    """User 1 rated every item and liked half, so all sampled negatives belong to user 2."""
    n = round(3000 * share)
    all_item_ratings = [(1, item, 2.0 + item % 2, 0) for item in range(-2, 3000)]
    write_rows(
        tmp_path,
        "ratings",
        all_item_ratings + [(2, -1 - i % 2, 5.0, 0) for i in range(n)],
    )
    write_rows(
        tmp_path, "movies", [(item, "Film", "Drama") for item in range(-2, 3000)]
    )
    for job_name in (
        "uniform_negatives",
        "fallback_negatives",
        "liked_profile_negatives",
        "balance_classes",
    ):
        samples_df = getattr(datasets, job_name)(spark, str(tmp_path)).filter(
            "user_id = 2 AND item_id >= 0"
        )
        item_ids = samples_df.toPandas().item_id
        assert len(item_ids) == item_ids.nunique() == n
        for modulus in range(2, 8):
            stddev = math.sqrt(n / modulus * (1 - 1 / modulus) * (1 - share))
            assert (
                np.abs(np.bincount(item_ids % modulus) - n / modulus).max() < 6 * stddev
            )


@given(st.integers(1, 300), st.integers(-(2**63), 2**63 - 1))
@settings(deadline=None, database=None)
def test_permute_indices_returns_permutation(size, key):
    indices = permute_indices(
        1, "test", np.full(size, key), np.arange(size), np.full(size, size)
    )
    assert sorted(indices) == list(range(size))


@pytest.mark.parametrize("size", [2, 3, 5, 10, 50])
def test_first_permuted_index_is_uniformly_distributed(size):
    n = 20_000 * size
    indices = permute_indices(
        1, "test", np.arange(n), np.zeros(n, int), np.full(n, size)
    )
    assert_counts_within_tolerance(
        dict(enumerate(np.bincount(indices))), dict.fromkeys(range(size), 20_000)
    )


@pytest.mark.parametrize(
    ("job", "strategy"),
    [
        (datasets.uniform_negatives, "uniform"),
        (datasets.liked_profile_negatives, "dissimilar_to_liked"),
        (datasets.balance_classes, "dissimilar"),
    ],
)
def test_jobs_sample_negatives_proportionally_to_balance_classes(
    spark, small_dir, job, strategy
):
    ratings = read_pandas(small_dir, "ratings")
    result = job(spark, small_dir).toPandas()
    if "observed" in result:
        assert result.observed.sum() == len(ratings)
        result = result[~result.observed]
    BruteForcePool(small_dir, strategy).check(
        result, 2 * (ratings.rating >= 3).sum() - len(ratings)
    )
    if "title" in result:
        titles = read_pandas(small_dir, "movies").set_index("item_id").title
        assert (result.item_id.map(titles).fillna("") == result.title.fillna("")).all()
        for entity in ("user", "item"):
            counts = ratings.groupby(f"{entity}_id").rating.count()
            assert (
                result[f"{entity}_id"].map(counts) == result[f"{entity}_count"]
            ).all()
        assert (
            result.epoch_s.dropna().isin(ratings.epoch_s).all()
            and not result.label.any()
        )


def test_fallback_job_fills_each_user_quota(spark, small_dir):
    pool = BruteForcePool(small_dir, "dissimilar")
    samples_by_user = dict(
        list(
            datasets.fallback_negatives(spark, small_dir).toPandas().groupby("user_id")
        )
    )
    assert samples_by_user.keys() == {
        user for user in pool.sizes if pool.fallback[user] and pool.sizes[user]
    }
    for user, samples in samples_by_user.items():
        assert sorted(samples.draw_no) == list(
            range(1, min(pool.n_rows[user], pool.n_items) + 1)
        )
        assert set(samples.item_id) <= pool.choices[user] and samples.item_id.is_unique


@pytest.mark.parametrize("fits", [True, False])
def test_fallback_repeats_items_only_when_candidates_are_exhausted(spark, fits):
    if not fits:
        force_blocked_execution(spark)
    seen = {1: range(50), 2: range(47), 3: range(20)}
    ratings_df = table(
        spark, "ratings", [(user, i, 4, 0) for user in seen for i in seen[user]]
    )
    movies_df = table(spark, "movies", [(item, "Film", "Drama") for item in range(50)])
    samples = (
        NegativePool(label_ratings(ratings_df), movies_df).fallback_draws().toPandas()
    )
    items_by_user = samples.groupby("user_id").item_id.agg(list)
    assert items_by_user.map(len).to_dict() == {2: 47, 3: 20}
    assert set(items_by_user[2]) == {47, 48, 49}
    assert len(set(items_by_user[3])) == 20 and min(items_by_user[3]) >= 20


def test_sampled_indices_are_routed_only_to_matching_blocks():
    counts_per_block = [[0, 2, 0, 1, *[0] * 96], [5] * 100]
    users = {
        "user_id": [1, 2],
        "profile": [["a"], []],
        "quota": [3, 1],
        "choices": counts_per_block,
    }
    routed = next(eligibility.route_picks(1, [pa.record_batch(users)])).to_pydict()
    assert routed["user_id"] == [1, 1, 2] and routed["block"][:2] == [1, 3]
    assert [sorted(indices) for indices in routed["places"][:2]] == [[0, 1], [0]]


tag_sets = st.sets(st.sampled_from("abcdefghij"), max_size=3).map(sorted)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(-5, 30), tag_sets, min_size=1),
    st.lists(st.tuples(tag_sets, st.sets(st.integers(-5, 30)).map(list)), min_size=1),
)
@example(items={0: []}, users=[([], [0])])
def test_eligible_counts_and_samples_match_brute_force(items, users):
    tag_list_type = pa.list_(pa.string())
    id_list_type = pa.list_(pa.int64())
    block = pa.table(
        {"item_id": list(items), "tags": pa.array(items.values(), tag_list_type)}
    )
    profiles, seen = zip(*users)
    expected = [
        {
            item
            for item in items
            if item not in seen_items and set(items[item]).isdisjoint(profile)
        }
        for profile, seen_items in users
    ]
    candidate_counts = [len(candidates) for candidates in expected]
    requests = pa.record_batch(
        {
            "user_id": range(len(users)),
            "profile": pa.array(profiles, tag_list_type),
            "seen": pa.array(seen, id_list_type),
            "quota": candidate_counts,
            "choices": [[count] for count in candidate_counts],
            "fallback": [False] * len(users),
        }
    )
    assert (
        next(eligibility.add_counts(block, [requests]))["eligible_here"].to_pylist()
        == candidate_counts
    )
    batches = list(eligibility.pick_items(1, block, [requests]))
    samples = {
        column: [value for batch in batches for value in batch[column].to_pylist()]
        for column in ("user_id", "item_id")
    }
    pairs = sorted(zip(samples["user_id"], samples["item_id"]))
    assert pairs == sorted(
        (user, item) for user, candidates in enumerate(expected) for item in candidates
    )

"""Test jobs against manually computed results, independently of their SQL statements."""

import pytest

from tests.helpers import SECONDS_PER_DAY, JOBS, NAN, collect_sorted_rows, write_rows


def run(spark, data_dir, job_name, **tables):
    for name, rows in tables.items():
        write_rows(data_dir, name, rows)
    return collect_sorted_rows(JOBS[job_name](spark, str(data_dir)))


def make_item_id_scoring_model(n_items):
    """Build tables for a dot-product run whose score equals the item ID for users 1 and 2."""
    return {
        "trials": [(1, "dot", 1.0, 2.0, 8.0, 0.1, 0.1, -0.7, False, None, None, None)],
        "user_factors": [(1, user, [1.0]) for user in (1, 2)],
        "item_factors": [(1, item, [float(item)]) for item in range(1, n_items + 1)],
    }


def make_line_rows(*lines):
    return [(line_no, "day-1", line) for line_no, line in enumerate(lines)]


def test_backtest_recommendations(spark, tmp_path):
    """User 1's top 10 is items 13 to 4. Of the liked items, 14 was already seen and 2 is a miss."""
    recent_ratings = [
        (1, item, 5.0, 400 * SECONDS_PER_DAY) for item in (14, 13, 13, 11, 2)
    ]
    ratings = [
        (1, 14, 1.0, 0),
        *recent_ratings,
        (1, 12, 2.5, 400 * SECONDS_PER_DAY),
        (2, 3, 5.0, None),
    ]
    tables = {"ratings": ratings, **make_item_id_scoring_model(14)}
    actual = run(spark, tmp_path, "backtest_recommendations", **tables)
    assert actual == [(1, 3, 2, pytest.approx((1 + 2 / 3) / 2))]


def test_refresh_recommendations(spark, tmp_path):
    tables = {
        "ratings": [(1, 12, 1.0, 0)],
        "rating_lines": make_line_rows("1::11::::", "2::1::4::5", "2::12"),
    }
    actual = run(
        spark,
        tmp_path,
        "refresh_recommendations",
        **tables,
        **make_item_id_scoring_model(12)
    )
    assert actual[:10] == [
        (1, rank, 11 - rank, 11 - rank, rank == 10) for rank in range(1, 11)
    ]
    assert actual[10:] == [
        (2, rank, 13 - rank, 13 - rank, False) for rank in range(1, 11)
    ]


def test_merge_rating_deliveries(spark, tmp_path):
    ratings = [(1, 1, 2.0, 10), (1, 2, 2.0, 10), (1, 3, 2.0, 10), (1, 4, NAN, None)]
    incoming_lines = make_line_rows(
        "1::1::5::9",
        "1::2::3::10",
        "1::3::::11",
        "1::4::::",
        "1::5::4::1",
        "1::6::x::1",
    )
    tables = {"ratings": ratings, "rating_lines": incoming_lines}
    assert run(spark, tmp_path, "merge_rating_deliveries", **tables) == [
        (1, 1, 2.0, 10, "kept"),
        (1, 2, 3.0, 10, "updated"),
        (1, 3, None, 11, "updated"),
        (1, 4, None, None, "kept"),
        (1, 5, 4.0, 1, "inserted"),
    ]


def test_merge_catalogue_feed(spark, tmp_path):
    movies = [(1, "A", "Drama"), (2, "B", "Drama"), (3, "C", None)]
    feed = enumerate(
        [b"1::X::Y", b"1::A::Drama", b" 2 ::B", b"4::Caf\xe9::", b"3::a::b::c"]
    )
    assert run(
        spark, tmp_path, "merge_catalogue_feed", movies=movies, movie_lines=feed
    ) == [
        (1, "A", "Drama", "kept"),
        (2, "B", None, "updated"),
        (3, "C", None, "kept"),
        (4, "Café", None, "inserted"),
    ]


def test_compare_runs_by_user(spark, tmp_path):
    """Average precision is 1 vs 1/2 for user 1 and 0 vs 0 for user 2; only run 1 scores user 3."""
    first_run = [
        (1, 1, 1, 1, 0.9),
        (1, 1, 2, 0, 0.1),
        (1, 2, 1, 0, 0.5),
        (1, 3, 1, 1, 0.5),
    ]
    second_run = [
        (2, 1, 1, 1, 0.1),
        (2, 1, 2, 0, 0.9),
        (2, 2, 2, 0, 0.5),
        (2, 3, 1, 1, NAN),
    ]
    actual = run(
        spark, tmp_path, "compare_runs_by_user", predictions=first_run + second_run
    )
    assert actual == [(1, 2, 2, 1, 0, 0.5, 0.25)]


def test_metrics_by_tag(spark, tmp_path):
    movies = [(1, "A", "Drama|Drama|War"), (2, "B", "Drama"), (3, "C", None)]
    predictions = [
        (1, 1, 1, 1, 0.5),
        (1, 1, 2, 0, 0.5),
        (1, 2, 2, 0, 0.25),
        (1, 1, 3, 1, 0.0),
    ]
    actual = run(
        spark, tmp_path, "metrics_by_tag", movies=movies, predictions=predictions
    )
    assert actual == [
        (1, "Drama", 3, pytest.approx(2 / 3), 0.75),
        (1, "War", 1, 1.0, None),
    ]


def test_precision_recall_curve(spark, tmp_path):
    predictions = [
        (1, 1, 1, label, score)
        for label, score in [(1, 1), (0, 1), (1, 0.5), (0, 0), (1, None)]
    ]
    assert run(spark, tmp_path, "precision_recall_curve", predictions=predictions) == [
        (1, 0, None, 1.0, 0.0),
        (1, 1, 1.0, 0.5, 0.5),
        (1, 2, 0.5, pytest.approx(2 / 3), 1.0),
        (1, 3, 0.0, 0.5, 1.0),
    ]


def test_temporal_split(spark, tmp_path):
    cutoff = 20 * SECONDS_PER_DAY
    timestamps = {
        (1, 1): cutoff - 1,
        (2, 2): 0,
        (1, 2): cutoff,
        (1, 3): cutoff,
        (3, 1): 200 * SECONDS_PER_DAY,
        (3, 3): None,
    }
    actual = run(
        spark,
        tmp_path,
        "temporal_split",
        ratings=[(*pair, 3.0, ts) for pair, ts in timestamps.items()],
    )
    assert [row[-1] for row in actual] == [
        "train",
        "test",
        "cold",
        "train",
        "cold",
        "undated",
    ]

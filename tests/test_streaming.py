"""Test that streaming results match batch results regardless of arrival order or restarts."""

import shutil

import pytest

from tastemill.jobs import streams, streams_sql
from tastemill.sources.tables import stream_table
from tastemill.streaming.ratings import start_rating_counts_stream
from tests.helpers import assert_same_rows, query, collect_sorted_rows, write_rows

STREAM_NAMES = [
    name.lower() for name in vars(streams_sql) if name.startswith("STREAM_")
]


@pytest.mark.parametrize("name", STREAM_NAMES)
def test_stream_output_is_exactly_once_after_restart(spark, odd_dir, tmp_path, name):
    job = getattr(streams, name)
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "out"

    def ignore_late_files(directory, _):
        return (
            ["part-1.parquet"] if "/rating" in directory.removeprefix(odd_dir) else []
        )

    shutil.copytree(odd_dir, input_dir, ignore=ignore_late_files)
    job(spark, str(input_dir), str(output_dir))
    # Simulate a job interrupted after writing its micro-batch but before the checkpoint commit.
    commits = list(output_dir.glob("checkpoints/*/commits/*"))
    assert commits
    for commit in commits:
        commit.unlink()
    shutil.copytree(odd_dir, input_dir, dirs_exist_ok=True)
    result_df = job(spark, str(input_dir), str(output_dir))
    assert_same_rows(result_df, query(odd_dir, getattr(streams_sql, name.upper())))


def test_running_stream_updates_table_as_files_arrive(spark, tmp_path):
    write_rows(tmp_path, "ratings", [(1, 5, 4.0, 10)])
    stream_df = stream_table(spark, str(tmp_path), "ratings")
    counts_stream = start_rating_counts_stream(
        stream_df, f"{tmp_path}/out", every="100 milliseconds"
    )
    try:
        counts_stream.queries[0].processAllAvailable()
        assert collect_sorted_rows(counts_stream.read()) == [
            ("item", 5, 1, 1, 10),
            ("user", 1, 1, 1, 10),
        ]
        write_rows(tmp_path / "upload", "ratings", [(1, 6, 2.0, 3)], "late")
        shutil.move(
            tmp_path / "upload/ratings.parquet/late.parquet",
            tmp_path / "ratings.parquet",
        )
        counts_stream.queries[0].processAllAvailable()
        assert collect_sorted_rows(counts_stream.read().filter("entity = 'user'")) == [
            ("user", 1, 2, 1, 10)
        ]
    finally:
        counts_stream.stop()

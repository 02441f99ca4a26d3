import json
import shutil
from contextlib import ExitStack

import pytest

from tastemill.config import RunParams
from tastemill.jobs import ingest, recommendations, runs
from tastemill.models.model import EmbeddingModel
from tastemill.plans.audit import check_models
from tastemill.session import run_concurrently
from tastemill.sources.delimited import read_inputs, read_ratings
from tastemill.sources.keyed_table import KeyedTable
from tastemill.sources.runs import RunStore, Trial
from tastemill.sources.storage import (
    exists,
    short_lived_scratch,
    short_lived_shuffles,
    stage,
)
from tastemill.sources.tables import read_table, create_small_df
from tests.helpers import read_pandas, collect_sorted_rows
from tests.odd_tables import MOVIE_LINES

SCHEMA = "key int, value string, priority int"


def test_overlapping_shuffle_cleanup_contexts_restore_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    spark.conf.set(conf_key, False)
    first_context = ExitStack()
    first_context.enter_context(short_lived_shuffles(spark))
    with short_lived_shuffles(spark):
        first_context.close()
        assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key) == "false"


def test_stage_writes_to_configured_checkpoint_dir(spark, tmp_path):
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = stage(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_scratch_cleanup_deletes_only_tables_staged_in_scope(spark):
    outer_df = stage(spark.range(3))
    with short_lived_scratch():
        files = (
            stage(outer_df).inputFiles()
            + run_concurrently(spark, lambda: stage(outer_df))[0].inputFiles()
        )
    assert files and not any(exists(spark, path) for path in files)
    assert outer_df.count() == 3


@pytest.mark.parametrize(("precedence", "winner"), [((), "v4"), (("priority",), "v1")])
def test_snapshots_preserve_upserts(spark, tmp_path, precedence, winner):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], precedence, max_changes=2)
    assert table.version() == -1 and table.read().isEmpty()
    for n, priority in enumerate([1, 9, None, 3, 2]):
        table.upsert(
            create_small_df(spark, SCHEMA, [(-1, f"v{n}", priority), (n, "own", 0)])
        )
    assert len(list(tmp_path.glob("*-snapshot-*.parquet"))) == 2
    assert [value for _, value, _ in collect_sorted_rows(table.read())] == [winner] + [
        "own"
    ] * 5
    assert collect_sorted_rows(table.read(version=0)) == [(-1, "v0", 1), (0, "own", 0)]


def test_upserts_are_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(create_small_df(spark, SCHEMA, [(1, "first", 0)]), version=0)
    table.upsert(create_small_df(spark, SCHEMA, [(1, "replayed", 0)]), version=0)
    table.upsert(create_small_df(spark, SCHEMA, [(1, "unfinished", 0)]), version=1)
    # Simulate a job interrupted just before the last write was committed.
    next(tmp_path.glob("*-changes-*/_SUCCESS")).unlink()
    assert collect_sorted_rows(table.read()) == [(1, "first", 0)]
    table.upsert(create_small_df(spark, SCHEMA, [(1, "second", 0)]), version=1)
    assert collect_sorted_rows(table.read()) == [(1, "second", 0)]


def test_small_batches_read_and_rewrite_only_affected_buckets(spark, tmp_path):
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=1)
    table.upsert(
        create_small_df(spark, SCHEMA, [(key, "old", 0) for key in range(400)])
    )
    batch_df = create_small_df(spark, SCHEMA, [(7, "new", 0)])
    bucket_rows = collect_sorted_rows(
        table.read(near=batch_df).selectExpr("key", "input_file_name()")
    )
    assert (
        7 in dict(bucket_rows)
        and len(bucket_rows) < 100
        and len(set(dict(bucket_rows).values())) == 1
    )
    table.upsert(batch_df)
    table.upsert(batch_df)
    assert len(list(tmp_path.glob("*2-snapshot-*/_bucket=*"))) == 1
    assert collect_sorted_rows(table.read()) == [
        (key, "new" if key == 7 else "old", 0) for key in range(400)
    ]


def test_delimited_files_are_read_as_tables(spark, tmp_path):
    (tmp_path / "ratings.dat").write_bytes(b"1::2::4.5::100\r\n\n 3 ::4::::\n")
    movies = '2::Old::Drama\n4::"Small" Talk::\n2::Café: Night, Day::Drama|Comedy\n'
    (tmp_path / "movies.dat").write_bytes(movies.encode("latin-1"))
    ratings, movies = read_inputs(spark, str(tmp_path))
    assert collect_sorted_rows(ratings) == [(1, 2, 4.5, 100), (3, 4, None, None)]
    assert collect_sorted_rows(movies) == [
        (2, "Café: Night, Day", "Drama|Comedy"),
        (4, '"Small" Talk', None),
    ]


def test_malformed_line_raises_unless_skipped(spark, tmp_path):
    path = tmp_path / "ratings.dat"
    # The malformed second line is synthetic test data.
    path.write_text("1::2::4::100\n1,2,4,100\n")
    assert read_ratings(spark, str(path), skip_malformed=True).count() == 1
    with pytest.raises(Exception, match="malformed line: 1,2,4,100"):
        read_ratings(spark, str(path)).count()


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_ratings,
        ingest.ingest_catalogue,
        ingest.merge_rating_deliveries,
        ingest.merge_catalogue_feed,
        recommendations.refresh_recommendations,
    ],
)
def test_jobs_are_idempotent(spark, odd_dir, tmp_path, job):
    first_result = collect_sorted_rows(job(spark, odd_dir, str(tmp_path)))
    assert collect_sorted_rows(job(spark, odd_dir, str(tmp_path))) == first_result
    for quarantine_path in tmp_path.glob("rejected_*"):
        assert read_pandas(tmp_path, quarantine_path.stem).line_id.is_unique


def test_rejected_lines_preserve_raw_bytes(spark, odd_dir, tmp_path):
    ingest.ingest_catalogue(spark, odd_dir, str(tmp_path))
    rejected_pdf = read_pandas(tmp_path, "rejected_movies").sort_values("line_id")
    assert list(rejected_pdf.line_bytes) == MOVIE_LINES[7:]


def test_save_overwrites_only_the_matching_run(spark, odd_dir, tmp_path):
    source = RunStore(spark, odd_dir)
    store = RunStore(spark, str(tmp_path))
    assert store.trials() == [] and store.best() is None
    store.copy_from(source)
    assert store.trials() == source.trials()
    other_run_files = sorted(tmp_path.glob("*/run_id=4/*"))

    dot_trial = source.best("dot")
    replacement = Trial(source.best("hybrid").run_id, dot_trial.params, -0.99)
    store.save(replacement, EmbeddingModel.restore(source, dot_trial).artifacts())
    assert store.best() == replacement
    assert store.artifact("dense_layers", replacement).isEmpty()
    stored_df = store.artifact("user_factors", replacement)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        source.artifact("user_factors", dot_trial)
    )
    assert sorted(tmp_path.glob("*/run_id=4/*")) == other_run_files


def test_interrupted_overwrite_preserves_existing_run(spark, odd_dir, tmp_path):
    source = RunStore(spark, odd_dir)
    store = RunStore(spark, str(tmp_path))
    store.copy_from(source)
    old_trial = source.best("deep")
    hybrid_trial = source.best("hybrid")
    new_trial = Trial(old_trial.run_id, hybrid_trial.params, -0.99)
    artifacts = source.artifacts(hybrid_trial)
    failing_df = artifacts["item_factors"].filter(
        "assert_true(item_id IS NULL, 'stopped') IS NULL"
    )
    with pytest.raises(Exception, match="stopped"):
        store.save(new_trial, {**artifacts, "item_factors": failing_df})
    assert store.trials() == source.trials()
    assert collect_sorted_rows(store.table("user_factors")) == collect_sorted_rows(
        source.table("user_factors")
    )

    dot_trial = source.best("dot")
    new_trial = Trial(old_trial.run_id, dot_trial.params, -0.99)
    store.save(new_trial, EmbeddingModel.restore(source, dot_trial).artifacts())
    assert (
        store.best() == new_trial
        and store.artifact("dense_layers", new_trial).isEmpty()
    )


def test_restore_rejects_run_without_embeddings(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    store.save(Trial(1, RunParams("dot", 2, 8, 2), -0.9), {})
    with pytest.raises(ValueError, match="no stored vectors"):
        EmbeddingModel.restore(store, store.best())


def test_save_rejects_unpartitioned_tables(spark, odd_dir):
    store = RunStore(spark, odd_dir)
    with pytest.raises(ValueError, match="is flat"):
        store.save(Trial(store.next_run_id(), RunParams("dot", 2, 8, 2)), {})


def test_archive_rejects_same_source_and_destination(spark, tmp_path):
    with pytest.raises(ValueError, match="its own folder"):
        runs.archive_runs(spark, str(tmp_path), f"file:{tmp_path}/")


@pytest.mark.parametrize(
    ("weights_of", "params", "complaint"),
    [
        ("dot", RunParams("dot", 9, 8, 2), "4 entries instead of 9"),
        ("deep", RunParams("hybrid", 3, 8, 2), "needs layers shaped"),
        ("deep", RunParams("dot", 3, 8, 2), "dot run has dense layers"),
    ],
)
def test_rejects_mismatched_weight_shapes(
    spark, odd_dir, tmp_path, weights_of, params, complaint
):
    source = RunStore(spark, odd_dir)
    store = RunStore(spark, str(tmp_path))
    store.save(Trial(1, params, -0.5), source.artifacts(source.best(weights_of)))
    with pytest.raises(Exception, match=complaint):
        check_models(store, read_table(spark, odd_dir, "ratings")).collect()


def test_read_best_params_accepts_integers_stored_as_floats(spark, tmp_path):
    logged_params = {
        "model_type": "deep",
        "embedding_size": 17.0,
        "batch_size": 16.0,
        "epochs": 6,
    }
    split_fractions = {"test_size": 0.123456789012345, "validation_split": 0.25}
    (tmp_path / "best_params.json").write_text(
        json.dumps({**logged_params, **split_fractions}, indent=2)
    )
    params = RunStore(spark, str(tmp_path)).read_best_params()
    assert params == RunParams("deep", 17, 16, 6, **split_fractions)


def test_evaluation_report_selects_run_by_params(spark, odd_dir, tmp_path):
    params = RunParams("concatenated", 2, 16, 4, test_size=0.15, validation_split=0.28)
    summary_pdf = runs.evaluate_best_run(
        spark, odd_dir, str(tmp_path), params
    ).toPandas()
    assert set(summary_pdf.run_id) == {7}
    assert set(summary_pdf.dropna().metric) == {
        "tn",
        "fp",
        "fn",
        "tp",
        "title_similarity",
    }
    output_names = {
        path.stem
        for path in (tmp_path / "concatenated_2_4_16_0.15_0.28_run7").iterdir()
    }
    assert output_names >= {
        "map_curve",
        "roc_curve",
        "precision_recall",
        "confusion_matrix",
        "item_map",
    }
    with pytest.raises(LookupError):
        RunStore(spark, odd_dir).find(RunParams("dot", 99, 8, 2))


def test_leaderboard_writes_single_sorted_csv(spark, odd_dir, tmp_path):
    runs.run_leaderboard(spark, odd_dir, str(tmp_path))
    (path,) = tmp_path.glob("leaderboard.csv/*.csv")
    positions = [line.split(",")[-1] for line in path.read_text().splitlines()]
    assert positions == ["position", "1", "2", "3", "4"]

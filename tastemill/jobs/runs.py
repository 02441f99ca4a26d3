"""Jobs that archive, validate and report on stored runs."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, lit, when

from tastemill.config import MAX_K, TITLE_PATTERN, RunParams, require
from tastemill.operators.classification_metrics import compare_on_shared_rows
from tastemill.operators.features import PAIR_COLUMNS
from tastemill.plans import audit, evaluation
from tastemill.sources.delimited import parse_rating_lines
from tastemill.sources.runs import RunStore
from tastemill.sources.storage import is_same_path, new_scratch_path, write_table
from tastemill.sources.tables import read_table, create_small_df


def archive_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive runs to per-run directories, re-save the best run, and return an inventory."""
    source_store = RunStore(spark, data_dir)
    archive_store = RunStore(spark, out_dir or new_scratch_path(spark, "archive"))
    require(
        not is_same_path(spark, data_dir, archive_store.folder),
        "an archive needs its own folder",
    )
    archive_store.copy_from(source_store)
    if best_trial := source_store.best():
        archive_store.save(best_trial, source_store.artifacts(best_trial))
    return audit.build_artifact_inventory(archive_store)


def load_best_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the best run's parameters as JSON, then use that file to load its predictions."""
    store = RunStore(spark, data_dir)
    best_trial = store.best()
    if best_trial is None:
        return (
            store.log()
            .drop("objective")
            .join(store.table("predictions"), "run_id")
            .limit(0)
        )
    output_store = RunStore(spark, out_dir or new_scratch_path(spark, "best-run"))
    output_store.write_best_params(best_trial.params)
    params = output_store.read_best_params()
    trial = store.find(params)
    param_cols = [lit(value).alias(name) for name, value in asdict(params).items()]
    run_id = lit(trial.run_id).cast("bigint").alias("run_id")
    predictions_df = store.artifact("predictions", trial).select(
        run_id, *param_cols, "*"
    )
    return predictions_df.withColumn("score", when(~isnan("score"), col("score")))


def check_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored model's weights and report its coverage of the ratings."""
    return audit.check_models(
        RunStore(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


def reselect_best_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate every stored model on incoming ratings and publish the most accurate one."""
    incoming_df = parse_rating_lines(
        read_table(spark, data_dir, "rating_lines")
    ).filter("valid")
    store = RunStore(spark, data_dir)
    ratings_df = read_table(spark, data_dir, "ratings")
    return audit.reselect(
        store,
        ratings_df,
        incoming_df,
        out_dir or new_scratch_path(spark, "reselection"),
    )


def challenge_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every other run with the best logged run on their shared hold-out rows.

    Logged objectives come from different hold-out sets, so a small gap may be sampling noise.
    """
    store = RunStore(spark, data_dir)
    best_trial = store.best()
    best_run_id = lit(best_trial and best_trial.run_id).cast("bigint")
    challengers_df = store.table("predictions").filter(col("run_id") != best_run_id)
    comparison_df = compare_on_shared_rows(
        challengers_df,
        store.artifact("predictions", best_trial),
        PAIR_COLUMNS,
        ["run_id"],
    )
    return comparison_df.select(best_run_id.alias("rival_run_id"), "*")


def evaluate_best_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: RunParams | None = None,
    max_k: int = MAX_K,
    pattern: str = TITLE_PATTERN,
    map_kind: str = "linear",
) -> DataFrame:
    """Write the full report for the best run, or the run with ``params``; return its summary."""
    store = RunStore(spark, data_dir)
    trial = store.find(params) if params else store.best()
    if trial is None:
        return create_small_df(spark, evaluation.SUMMARY_SCHEMA)
    ratings_df = read_table(spark, data_dir, "ratings")
    movies_df = read_table(spark, data_dir, "movies")
    output_dir = out_dir or new_scratch_path(spark, "reports")
    return evaluation.write_report(
        store, trial, ratings_df, movies_df, output_dir, max_k, pattern, map_kind
    )


def run_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank stored runs by MAP@10 in ascending order and export the leaderboard as CSV."""
    output_dir = out_dir or new_scratch_path(spark, "reports")
    return evaluation.export_leaderboard(RunStore(spark, data_dir), output_dir)


def learning_curves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the validation loss and accuracy per epoch for every trained model."""
    curves_df = evaluation.curves_from_files(read_table(spark, data_dir, "histories"))
    return write_table(
        curves_df, out_dir or new_scratch_path(spark, "reports"), "learning_curves"
    )

"""Audit the artifacts in a run store and validate its models against the current ratings."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    size,
    try_divide,
)

from tastemill.config import ENTITIES, require
from tastemill.functions.scores import has_valid_score
from tastemill.models.model import EmbeddingModel, require_vector_size
from tastemill.operators.classification_metrics import roc_auc
from tastemill.operators.features import PAIR_COLUMNS, label_ratings
from tastemill.operators.joins import intersect_distinct, lookup_join, sized
from tastemill.session import run_concurrently
from tastemill.sources.runs import RunStore, Trial
from tastemill.sources.storage import stage, write_table
from tastemill.sources.tables import create_small_df

_RESCORED_SCHEMA = "run_id bigint, user_id bigint, item_id bigint, label int, known boolean, score double"
_RESELECTED_SCHEMA = "run_id bigint, n_rows bigint, n_known bigint, accuracy double, auc double, is_best boolean"
_SCORE_DECIMALS = 9
_MAX_CONCURRENT_RUNS = 8


def build_artifact_inventory(store: RunStore) -> DataFrame:
    """Return artifact row counts and a weight checksum for each logged run."""

    def select_weight_stats(
        table_name: str, count_col: str, weights_expr: str
    ) -> DataFrame:
        checksum = (
            f"aggregate({weights_expr}, 0D, (total, entry) -> total + abs(entry))"
        )
        return store.table(table_name).selectExpr(
            "run_id", f"1 {count_col}", f"{checksum} weight_abs_sum"
        )

    is_scored = has_valid_score().cast("int").alias("n_scored")
    totals = _sum_per_run(
        store.table("trials").select("run_id"),
        store.table("predictions").select(
            "run_id", lit(1).alias("n_predictions"), is_scored
        ),
        select_weight_stats("user_factors", "n_user_vectors", "vec"),
        select_weight_stats("item_factors", "n_item_vectors", "vec"),
        select_weight_stats(
            "dense_layers", "n_layers", "concat(flatten(kernel), bias)"
        ),
    )
    return totals.select(*totals.drop("weight_abs_sum").columns, "weight_abs_sum")


def check_models(store: RunStore, ratings: DataFrame) -> DataFrame:
    """Restore every finished run and report its model size and coverage of ``ratings``.

    The job fails if weight shapes do not match the run's parameters. Each id is joined to an array
    of the runs that contain it, so the number of ratings scans is independent of the run count.
    """
    trials = store.finished()
    networks = {
        trial.run_id: EmbeddingModel.restore(store, trial).network for trial in trials
    }
    dot_run_ids = [run_id for run_id, network in networks.items() if not network.shapes]
    unexpected_layers = store.table("dense_layers").filter(
        col("run_id").isin(dot_run_ids)
    )
    require(unexpected_layers.isEmpty(), "a dot run has dense layers")
    model_sizes = [
        (run_id, net.embedding_size, net.n_weights) for run_id, net in networks.items()
    ]
    runs = create_small_df(
        store.spark, "run_id bigint, size int, n_weights bigint", model_sizes
    )

    all_run_ids = lit(list(networks)).cast("array<bigint>")
    count_dfs = []
    pairs = ratings.select(PAIR_COLUMNS)
    for entity in ENTITIES:
        id_col = f"{entity}_id"
        vectors = store.table(f"{entity}_factors")
        n_weights = size(require_vector_size(col("size"))).alias("n_weights")
        run_vectors = vectors.join(broadcast(runs), "run_id")
        count_dfs.append(
            run_vectors.select("run_id", lit(1).alias(f"n_{entity}s"), n_weights)
        )

        runs_by_entity = sized(
            vectors.groupBy(id_col).agg(collect_list("run_id").alias(entity))
        )
        missing_run_id = explode(
            coalesce(array_except(all_run_ids, entity), all_run_ids)
        )
        ids = ratings.select(id_col).distinct().join(runs_by_entity, id_col, "left")
        count_dfs.append(
            ids.select(
                missing_run_id.alias("run_id"), lit(1).alias(f"unknown_{entity}s")
            )
        )
        pairs = lookup_join(pairs, runs_by_entity, id_col, "inner")
    coverage_counts = pairs.groupBy(*ENTITIES).agg(count("*").alias("covered"))
    covering_run_id = explode(array_intersect(*ENTITIES))
    count_dfs.append(coverage_counts.select(covering_run_id.alias("run_id"), "covered"))
    covered_share = try_divide("covered", lit(ratings.count())).alias("covered_share")
    return _sum_per_run(runs.drop("size"), *count_dfs).select(
        "run_id",
        "n_users",
        "n_items",
        "n_weights",
        "unknown_users",
        "unknown_items",
        covered_share,
    )


def reselect(
    store: RunStore, ratings: DataFrame, incoming: DataFrame, folder: str
) -> DataFrame:
    """Evaluate every finished run on the ``incoming`` user-item pairs absent from ``ratings``.

    Writes each run's raw scores and the most accurate run's parameters to ``folder``; ties go to
    the earliest run. Falls back to the logged objective if there are no new pairs. The store is
    not modified.
    """
    spark = store.spark
    trials = store.finished()
    labeled = stage(label_ratings(incoming))
    existing_pairs = intersect_distinct(
        ratings, sized(labeled.select(PAIR_COLUMNS).distinct())
    )
    new_ratings = stage(
        labeled.drop("epoch_s").join(existing_pairs, PAIR_COLUMNS, "left_anti")
    )

    def rescore(trial: Trial) -> DataFrame:
        model = EmbeddingModel.restore(store, trial, ratings)
        scored = model.raw_scores(model.with_counts(new_ratings, ratings)).select(
            lit(trial.run_id).cast("bigint").alias("run_id"),
            *new_ratings.columns,
            "known",
            F.round("score", _SCORE_DECIMALS).alias("score"),
        )
        return write_table(scored, f"{folder}/new_predictions", f"run-{trial.run_id}")

    scored = create_small_df(spark, _RESCORED_SCHEMA)
    for start in range(0, len(trials), _MAX_CONCURRENT_RUNS):
        batch = [
            partial(rescore, trial)
            for trial in trials[start : start + _MAX_CONCURRENT_RUNS]
        ]
        scored = reduce(DataFrame.union, run_concurrently(spark, *batch), scored)
    counts = scored.groupBy("run_id").agg(count("*"), count_if("known"))
    metrics = roc_auc(scored, ["run_id"]).select("run_id", "accuracy", "auc")
    run_metrics = {row.run_id: row for row in counts.join(metrics, "run_id").collect()}
    best = (
        min(trials, key=lambda t: -run_metrics[t.run_id].accuracy)
        if run_metrics
        else store.best()
    )
    if best:
        RunStore(spark, folder).write_best_params(best.params)
    rows = [
        (*run_metrics.get(t.run_id, (t.run_id, 0, 0, None, None)), t == best)
        for t in trials
    ]
    return create_small_df(spark, _RESELECTED_SCHEMA, rows)


def _sum_per_run(runs: DataFrame, *dfs: DataFrame) -> DataFrame:
    """Sum the non-key columns of all inputs for each run in ``runs``, treating nulls as 0."""
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), dfs, runs
    )
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in unioned.columns[1:]]
    return unioned.groupBy("run_id").agg(*sums).join(runs, "run_id", "left_semi")

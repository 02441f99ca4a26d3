"""Scoring and recommendation jobs that use the best stored run, overall or per model type."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, expr, inline, lit

from tastemill.config import MAX_K, TITLE_PATTERN, TOP_K, RunParams
from tastemill.functions.scores import predicted_class
from tastemill.models.model import EmbeddingModel
from tastemill.models.recommend import (
    RANKED_COLUMNS,
    as_rows,
    audiences,
    recommend,
    recommend_approximately,
)
from tastemill.operators.features import (
    PAIR_COLUMNS,
    attach_counts,
    attach_titles,
    label_ratings,
)
from tastemill.operators.joins import intersect_distinct, lookup_join, sized
from tastemill.operators.ranking_metrics import list_quality
from tastemill.operators.splits import in_last_days
from tastemill.plans import serving
from tastemill.plans.evaluation import build_report_name, write_report
from tastemill.session import run_concurrently
from tastemill.sources.delimited import parse_rating_lines
from tastemill.sources.runs import RunStore, Trial
from tastemill.sources.storage import new_scratch_path, stage, write_table
from tastemill.sources.tables import read_table, create_small_df

_SCORED_PAIRS = (
    "model_type string, user_id bigint, item_id bigint, known boolean, activity double, "
    "score double, predicted int"
)
_RANKED = "user_id bigint, rank int, item_id bigint, score double"
_RERANKED = f"model_type string, run_id bigint, {_RANKED}"
_SERVED = f"run_id bigint, run_name string, {_RANKED}"


def score_pairs_dot(
    spark: SparkSession, data_dir: str, as_chance: bool = False
) -> DataFrame:
    """Score and classify every rated user-item pair with the best dot model.

    All ``score_pairs`` jobs return the raw model output, or a probability if ``as_chance`` is set.
    """
    return _score_pairs(spark, data_dir, ["dot"], as_chance).drop(
        "model_type", "activity"
    )


def score_pairs_dense(
    spark: SparkSession, data_dir: str, as_chance: bool = False
) -> DataFrame:
    """Score and classify every rated pair with the best concatenated and best deep models."""
    return _score_pairs(spark, data_dir, ["concatenated", "deep"], as_chance).drop(
        "activity"
    )


def score_pairs_hybrid(
    spark: SparkSession, data_dir: str, as_chance: bool = False
) -> DataFrame:
    """Score every rated pair with the best hybrid model, using the user's scaled rating count."""
    return _score_pairs(spark, data_dir, ["hybrid"], as_chance).drop("model_type")


def recommend_dot(spark: SparkSession, data_dir: str, n: int = TOP_K) -> DataFrame:
    """Return the top ``n`` unseen items per user from the best dot model, with titles."""
    ranked_df = recommend(*_load_model_and_ratings(spark, data_dir, "dot"), n)
    with_titles_df = attach_titles(
        ranked_df, read_table(spark, data_dir, "movies"), costly=True
    )
    return with_titles_df.select(*RANKED_COLUMNS, "title")


def recommend_hybrid(spark: SparkSession, data_dir: str, n: int = TOP_K) -> DataFrame:
    """Return the top ``n`` unseen items per user from the best hybrid model."""
    return recommend(*_load_model_and_ratings(spark, data_dir, "hybrid"), n)


def recommend_best_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = TOP_K
) -> DataFrame:
    """Return each user's top ``n`` unseen items from the best run, and write one list per user."""
    recs_df = serving.recommend_for_all_users(
        *_load_model_and_ratings(spark, data_dir), n
    )
    return as_rows(
        write_table(
            recs_df, out_dir or new_scratch_path(spark, "lists"), "recommended_lists"
        )
    )


def item_audiences(spark: SparkSession, data_dir: str, n: int = TOP_K) -> DataFrame:
    """Return each item's top ``n`` users from the best dot model, excluding users who rated it.

    Useful for promoting items that do not appear in any user's recommendations.
    """
    return audiences(*_load_model_and_ratings(spark, data_dir, "dot"), n)


def serve_named_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: RunParams | None = None,
    n: int = TOP_K,
    max_k: int = MAX_K,
    pattern: str = TITLE_PATTERN,
    map_kind: str = "tsne",
) -> DataFrame:
    """Write the report and recommendations for the run named by ``params`` (default: latest)."""
    store = RunStore(spark, data_dir)
    output_dir = out_dir or new_scratch_path(spark, "served")
    params = params or next(
        (trial.params for trial in reversed(store.finished())), None
    )
    if params is None:
        return create_small_df(spark, _SERVED)
    trial = store.named(params.name)
    ratings_df = read_table(spark, data_dir, "ratings")
    movies_df = read_table(spark, data_dir, "movies")
    recs_df = serving.recommend_for_all_users(
        EmbeddingModel.restore(store, trial, ratings_df), ratings_df, n
    )
    recs_df, _ = run_concurrently(
        spark,
        partial(
            write_table,
            recs_df,
            f"{output_dir}/{build_report_name(trial)}",
            "recommended_lists",
        ),
        partial(
            write_report,
            store,
            trial,
            ratings_df,
            movies_df,
            output_dir,
            max_k,
            pattern,
            map_kind,
        ),
    )
    run_id = lit(trial.run_id).cast("bigint").alias("run_id")
    return as_rows(recs_df).select(run_id, lit(params.name).alias("run_name"), "*")


def approx_recommendations(
    spark: SparkSession, data_dir: str, n: int = TOP_K
) -> DataFrame:
    """Return the approximate top ``n`` unseen items per user without scoring all pairs."""
    return recommend_approximately(*_load_model_and_ratings(spark, data_dir, "dot"), n)


def retrieve_and_rerank(
    spark: SparkSession, data_dir: str, n: int = TOP_K, recall: float = 0.97
) -> DataFrame:
    """Return the approximate top ``n`` unseen items per user for each network type's best run.

    Each network reranks only a candidate set per user, which is faster on a large catalogue.
    """
    store = RunStore(spark, data_dir)
    ratings_df = read_table(spark, data_dir, "ratings")

    def recommend_for_trial(trial: Trial) -> DataFrame:
        model = EmbeddingModel.restore(store, trial, ratings_df)
        run_cols = lit(trial.params.model_type), lit(trial.run_id)
        return recommend_approximately(model, ratings_df, n, recall).select(
            *run_cols, "*"
        )

    best_trials = filter(None, map(store.best, ["concatenated", "deep", "hybrid"]))
    rec_dfs = run_concurrently(
        spark, *[partial(recommend_for_trial, trial) for trial in best_trials]
    )
    return reduce(DataFrame.union, rec_dfs, create_small_df(spark, _RERANKED))


def refresh_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored recommendations from incoming rating lines and flag the new entries."""
    model, ratings_df = _load_model_and_ratings(spark, data_dir, "dot")
    output_dir = out_dir or new_scratch_path(spark, "recommendations")
    table = serving.open_recommendations_table(spark, f"{output_dir}/lists")
    table.upsert(serving.recommend_for_all_users(model, ratings_df), version=0)
    parsed_df = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    incoming_df = parsed_df.filter("valid").select(PAIR_COLUMNS)
    stale_users_df = serving.find_stale_users(table.read(), incoming_df)
    serving.replace_lists(
        table, model, stale_users_df, ratings_df.select(PAIR_COLUMNS).union(incoming_df)
    )
    original_df = table.read(version=0).select(
        "user_id", col("items.item_id").alias("original")
    )
    return (
        table.read()
        .join(original_df, "user_id")
        .select("user_id", inline("items"), "original")
        .select(
            *RANKED_COLUMNS, expr("NOT array_contains(original, item_id) AS is_new")
        )
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's recommendation count with its rating count to show popularity bias."""
    model, ratings_df = _load_model_and_ratings(spark, data_dir, "dot")
    exposure_df = (
        recommend(model, ratings_df)
        .groupBy("item_id")
        .agg(
            count("*").alias("n_lists"),
            count_if(col("rank") == 1).alias("n_first"),
            avg("rank").alias("mean_rank"),
        )
    )
    item_counts_df = attach_counts(
        model.factors["item"].select("item_id"), ratings_df, ["item"]
    )
    return (
        item_counts_df.join(exposure_df, "item_id", "left")
        .fillna(0, ["n_lists", "n_first"])
        .select(*exposure_df.columns, "item_count")
    )


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate recommendations as of 180 days ago against users' positive ratings since then."""
    model, ratings_df = _load_model_and_ratings(spark, data_dir, "dot")
    is_recent = in_last_days(ratings_df)
    history_df = ratings_df.filter(~is_recent).select(PAIR_COLUMNS)
    positives_df = (
        label_ratings(ratings_df)
        .filter(is_recent & (col("label") == 1))
        .select(PAIR_COLUMNS)
    )
    for entity, factors_df in model.factors.items():
        positives_df = lookup_join(
            positives_df, factors_df.select(f"{entity}_id"), f"{entity}_id", "left_semi"
        )
    positives_df = stage(positives_df.distinct())
    relevant_df = stage(
        positives_df.join(
            intersect_distinct(history_df, positives_df), PAIR_COLUMNS, "left_anti"
        )
    )
    users_df = sized(relevant_df.select("user_id").distinct())
    seen_df = lookup_join(history_df, users_df, "user_id", "left_semi")
    return list_quality(
        recommend(model.for_ids("user", users_df), seen_df), relevant_df
    )


def _load_model_and_ratings(
    spark: SparkSession, data_dir: str, model_type: str | None = None
) -> tuple[EmbeddingModel, DataFrame]:
    store = RunStore(spark, data_dir)
    ratings_df = read_table(spark, data_dir, "ratings")
    return EmbeddingModel.restore(store, store.best(model_type), ratings_df), ratings_df


def _score_pairs(
    spark: SparkSession, data_dir: str, model_types: list[str], as_chance: bool
) -> DataFrame:
    """Score the distinct rated pairs with each model type's best run, if it has one."""
    store = RunStore(spark, data_dir)
    ratings_df = read_table(spark, data_dir, "ratings")
    pairs_df = sized(ratings_df.select(PAIR_COLUMNS).distinct())
    result_df = create_small_df(spark, _SCORED_PAIRS)
    for trial in filter(None, map(store.best, model_types)):
        model = EmbeddingModel.restore(store, trial, ratings_df)
        score_fn = model.chances if as_chance else model.raw_scores
        scored_df = (
            score_fn(model.with_counts(pairs_df, ratings_df))
            .withColumn("model_type", lit(trial.params.model_type))
            .withColumn("predicted", predicted_class())
            .withColumnRenamed("user_count_scaled", "activity")
        )
        result_df = result_df.unionByName(scored_df, allowMissingColumns=True).select(
            result_df.columns
        )
    return result_df

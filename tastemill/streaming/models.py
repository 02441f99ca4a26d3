"""Apply a stored model to a stream of ratings. Models that need rating counts are unsupported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, when

from tastemill.config import DECISION_THRESHOLD, TOP_K, require
from tastemill.functions.ratings import event_date
from tastemill.models.model import EmbeddingModel
from tastemill.models.recommend import as_rows
from tastemill.operators.classification_metrics import CONFUSION_CELLS, confusion_counts
from tastemill.operators.features import PAIR_COLUMNS, label_ratings
from tastemill.plans.serving import (
    find_stale_users,
    replace_lists,
    open_recommendations_table,
)
from tastemill.sources.keyed_table import KeyedTable
from tastemill.sources.storage import stage
from tastemill.streaming.live_table import LiveTable, for_each_batch, start


def start_daily_quality_stream(
    ratings_df: DataFrame,
    model: EmbeddingModel,
    folder: str,
    every: str | None = None,
    threshold: float = DECISION_THRESHOLD,
) -> LiveTable:
    """Maintain the model's confusion matrix per UTC date, to monitor model drift.

    A raw score of at least ``threshold`` predicts a like; for log-odds, 0 is a probability of 0.5.
    Rows whose user or item has no embedding count as ``n_unknown``. Each micro-batch adds its
    counts to the stored totals under its batch id, so a replayed batch is not double-counted.
    """
    require(
        not model.network.n_meta, "a stream carries no rating counts for a hybrid model"
    )
    count_columns = ["n_unknown", *CONFUSION_CELLS]
    schema = ", ".join(
        ["event_date date", *[f"{name} bigint" for name in count_columns]]
    )
    table = KeyedTable(
        ratings_df.sparkSession, f"{folder}/daily_quality", schema, ["event_date"]
    )

    def merge_counts(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = model.raw_scores(
            label_ratings(batch_df).filter(isnotnull("epoch_s"))
        )
        batch_counts_df = (
            scored_df.withColumn("score", when(col("known"), col("score")))
            .groupBy(event_date().alias("event_date"))
            .agg(
                count_if(~col("known")).alias("n_unknown"), *confusion_counts(threshold)
            )
        )
        grouped_by_date = batch_counts_df.unionByName(table.read()).groupBy(
            "event_date"
        )
        table.upsert(
            grouped_by_date.agg(*[F.sum(name).alias(name) for name in count_columns]),
            batch_id,
        )

    writer = for_each_batch(ratings_df, merge_counts)
    return LiveTable(
        [start(writer, f"{folder}/checkpoints/daily_quality", every)], table.read
    )


def start_recommendations_stream(
    ratings_df: DataFrame,
    model: EmbeddingModel,
    folder: str,
    n: int = TOP_K,
    every: str | None = None,
) -> LiveTable:
    """Maintain the top ``n`` unseen items for each user with an embedding and at least one rating.

    Each micro-batch records the seen items, then computes recommendations for its users who have
    none yet or just rated a recommended item. Both steps are idempotent, so the query can safely
    be interrupted at any point.
    """
    require(
        not model.network.n_meta, "a stream carries no rating counts for a hybrid model"
    )
    spark = ratings_df.sparkSession
    seen_table = KeyedTable(
        spark, f"{folder}/seen", "user_id bigint, item_id bigint", PAIR_COLUMNS
    )
    recs_table = open_recommendations_table(spark, f"{folder}/live_lists")

    def update_recommendations(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = stage(batch_df.select(PAIR_COLUMNS).distinct())
        seen_table.upsert(batch_df, batch_id)
        current_recs_df = recs_table.read(near=batch_df)
        new_users_df = (
            batch_df.select("user_id")
            .distinct()
            .join(current_recs_df, "user_id", "left_anti")
        )
        users_to_refresh_df = new_users_df.union(
            find_stale_users(current_recs_df, batch_df)
        )
        replace_lists(
            recs_table, model, users_to_refresh_df, seen_table.read(near=batch_df), n
        )

    query = start(
        for_each_batch(ratings_df, update_recommendations),
        f"{folder}/checkpoints/lists",
        every,
    )
    return LiveTable([query], lambda: as_rows(recs_table.read()))

"""Store recommendation lists and refresh them to exclude newly rated items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.config import TOP_K
from tastemill.models.model import EmbeddingModel
from tastemill.models.recommend import LIST_SCHEMA, as_lists, as_rows, recommend
from tastemill.operators.features import PAIR_COLUMNS
from tastemill.operators.joins import lookup_join
from tastemill.sources.keyed_table import KeyedTable
from tastemill.sources.storage import stage


def open_recommendations_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the recommendations table, keyed by user.

    Each list is a single row, so an upsert replaces it entirely and leaves no stale ranks. Use one
    folder per model: lists are refreshed when ratings arrive, not when the model changes.
    """
    return KeyedTable(spark, folder, LIST_SCHEMA, ["user_id"])


def recommend_for_all_users(
    model: EmbeddingModel, seen: DataFrame, n: int = TOP_K
) -> DataFrame:
    """Return a top-``n`` recommendation list for every user in the model."""
    return as_lists(recommend(model, seen, n), model.factors["user"])


def find_stale_users(recommendations: DataFrame, newly_seen: DataFrame) -> DataFrame:
    """Return the users whose recommendations contain a newly seen item.

    No other user's list can change unless the model uses rating counts as features.
    """
    stale = as_rows(recommendations).join(
        newly_seen.select(PAIR_COLUMNS).distinct(), PAIR_COLUMNS, "left_semi"
    )
    return stale.select("user_id").distinct()


def replace_lists(
    table: KeyedTable,
    model: EmbeddingModel,
    users: DataFrame,
    seen: DataFrame,
    n: int = TOP_K,
) -> None:
    """Recompute and upsert recommendations for ``users`` only, which must be distinct."""
    users = stage(users)
    seen_by_users = lookup_join(seen, users, "user_id", "left_semi")
    table.upsert(
        recommend_for_all_users(model.for_ids("user", users), seen_by_users, n)
    )

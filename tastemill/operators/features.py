"""Base features for downstream steps: labels, rating counts, titles and tags."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    log,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)

from tastemill.config import ENTITIES, LIKE_THRESHOLD
from tastemill.functions.ratings import event_date, like_label, clean_rating, tag_set
from tastemill.operators.blocks import get_block_rows
from tastemill.operators.joins import find_hot_keys, lookup_join, sized
from tastemill.operators.scaling import QuantileScalerModel
from tastemill.session import run_concurrently, parallelism

PAIR_COLUMNS = ["user_id", "item_id"]

# Distinct counts are exact up to 2 ** 14 ids and have a standard error of 0.8% above that.
_SKETCH_LOG_SIZE = 14
# Id pairs are much smaller than vectors, so more of them fit in a task.
_PAIRS_PER_VECTOR = 32


def label_ratings(ratings: DataFrame, threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """Convert ratings to labelled interactions: ``user_id, item_id, epoch_s, label``."""
    return ratings.select(
        *PAIR_COLUMNS, "epoch_s", like_label(threshold).alias("label")
    )


def count_ratings(ratings: DataFrame, entity: str) -> DataFrame:
    """Count the non-missing ratings per user or item as ``<entity>_count``."""
    return ratings.groupBy(f"{entity}_id").agg(
        count(clean_rating()).alias(f"{entity}_count")
    )


def attach_counts(
    df: DataFrame | Callable[[], DataFrame],
    ratings: DataFrame,
    entities: Sequence[str] = ENTITIES,
    scaler: QuantileScalerModel | None = None,
) -> DataFrame:
    """Add ``user_count`` and ``item_count`` computed from ``ratings``, with 0 for unknown ids.

    With a ``scaler``, also add the scaled counts, computed once per id instead of once per row.
    If building ``df`` triggers Spark jobs, pass a callable to run it concurrently with the counts.
    """
    build_df = df if callable(df) else lambda: df
    count_builders = [
        partial(sized, count_ratings(ratings, entity)) for entity in entities
    ]
    df, *count_tables = run_concurrently(
        ratings.sparkSession, build_df, *count_builders
    )
    for entity, counts in zip(entities, count_tables):
        column = f"{entity}_count"
        zero_fill_cols = [column]
        if scaler and column in scaler.columns:
            counts = QuantileScalerModel({column: scaler.knots[column]}).transform(
                counts
            )
            zero_fill_cols += [f"{column}_scaled"] if len(scaler.knots[column]) else []
        df = lookup_join(df, counts, f"{entity}_id", count=column).fillna(
            0, zero_fill_cols
        )
    return df


def attach_titles(
    df: DataFrame,
    movies: DataFrame,
    key: str = "item_id",
    title_col: str = "title",
    costly: bool = False,
) -> DataFrame:
    """Add the title of the item in column ``key``, or null if it is not in the catalogue."""
    return lookup_join(
        df, movies.select("item_id", "title").toDF(key, title_col), key, costly=costly
    )


def attach_features(
    df: DataFrame | Callable[[], DataFrame], ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add the user and item rating counts (see ``attach_counts``) and the item title."""
    return attach_titles(attach_counts(df, ratings), movies)


def attach_tags(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the item's ``tags``, or an empty array if it is untagged or not in the catalogue."""
    tagged = lookup_join(
        df, movies.select("item_id", tag_set().alias("tags")), "item_id"
    )
    return tagged.withColumn("tags", coalesce("tags", array().cast("array<string>")))


def explode_tags(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Explode each row into one row per ``tag`` of its item."""
    return attach_tags(df, movies).select(*df.columns, explode("tags").alias("tag"))


def build_tag_profiles(interactions: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the distinct items, and how many of them were liked, per user and tag.

    Rows are shuffled once, by user, into enough partitions to bound the partition size. To avoid
    skew, the few hot users are instead pre-aggregated map-side and shuffled by user and item.
    """

    def aggregate_by_tag(df: DataFrame) -> DataFrame:
        pairs = df.groupBy(PAIR_COLUMNS).agg(F.max("label").alias("liked"))
        return (
            explode_tags(pairs, movies)
            .groupBy("user_id", "tag")
            .agg(count("*").alias("n_items"), F.sum("liked").alias("n_liked"))
        )

    spark = interactions.sparkSession
    hot_users = list(find_hot_keys(interactions, "user_id"))
    min_partitions = (
        interactions.count() // (_PAIRS_PER_VECTOR * get_block_rows(spark)) + 1
    )
    is_hot = col("user_id").isin(hot_users).eqNullSafe(True)
    non_hot_df = interactions.filter(~is_hot).repartition(
        max(min_partitions, parallelism(spark)), "user_id"
    )
    profiles = aggregate_by_tag(non_hot_df)
    return (
        profiles.union(aggregate_by_tag(interactions.filter(is_hot)))
        if hot_users
        else profiles
    )


def count_classes(interactions: DataFrame) -> DataFrame:
    """Return one row with ``n_positive``, ``n_negative`` and their difference, ``deficit``."""
    return interactions.agg(
        count_if(col("label") == 1).alias("n_positive"),
        count_if(col("label") == 0).alias("n_negative"),
    ).withColumn("deficit", col("n_positive") - col("n_negative"))


def summarize_interactions(interactions: DataFrame) -> DataFrame:
    """Return one row with class counts, distinct user, item and pair counts, and maximum ids."""
    pairs = interactions.groupBy(PAIR_COLUMNS).agg(
        F.sum("label").alias("liked"), count("*").alias("n")
    )
    entity_totals = pairs.groupingSets([["user_id"], ["item_id"]], *PAIR_COLUMNS).agg(
        F.sum("liked").alias("liked"), F.sum("n").alias("n"), count("*").alias("pairs")
    )
    n_positive, n_rows, n_pairs = (
        coalesce(F.sum(when(isnotnull("item_id"), col(column))), lit(0))
        for column in ("liked", "n", "pairs")
    )
    return entity_totals.agg(
        n_positive.alias("n_positive"),
        (n_rows - n_positive).alias("n_negative"),
        (2 * n_positive - n_rows).alias("deficit"),
        count("user_id").alias("n_users"),
        count("item_id").alias("n_items"),
        n_pairs.alias("n_pairs"),
        F.max("user_id").alias("max_user_id"),
        F.max("item_id").alias("max_item_id"),
    )


def estimate_monthly_cardinalities(ratings: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative distinct user and item counts for each UTC month.

    A single pass builds the monthly theta sketches, which are merged for the cumulative counts.
    """
    sketches = [
        theta_sketch_agg(f"{e}_id", _SKETCH_LOG_SIZE).alias(e) for e in ENTITIES
    ]
    monthly_sketches = (
        ratings.filter(isnotnull("epoch_s"))
        .groupBy(trunc(event_date(), "month").alias("month_start"))
        .agg(count("*").alias("n_rows"), *sketches)
        .unpivot(["month_start", "n_rows"], list(ENTITIES), "entity", "sketch")
    )
    cumulative_window = Window.partitionBy("entity").orderBy("month_start")
    merged = theta_union_agg("sketch", _SKETCH_LOG_SIZE).over(cumulative_window)
    estimates = monthly_sketches.withColumns(
        {
            "in_month": theta_sketch_estimate("sketch"),
            "to_date": theta_sketch_estimate(merged),
        }
    )

    def pivot_estimate(entity: str, estimate_col: str):
        return F.max(when(col("entity") == entity, col(estimate_col)))

    return estimates.groupBy("month_start", "n_rows").agg(
        *[
            pivot_estimate(entity, "in_month").alias(f"n_{entity}s")
            for entity in ENTITIES
        ],
        *[
            pivot_estimate(entity, "to_date").alias(f"{entity}s_to_date")
            for entity in ENTITIES
        ],
    )


def compute_item_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``item_id, title, item_count, log_count`` for every item in ``ratings``."""
    items = attach_titles(count_ratings(ratings, "item"), movies)
    return items.select(
        "item_id", "title", "item_count", log("item_count").alias("log_count")
    )


def find_matching_titles(items: DataFrame, pattern: str) -> DataFrame:
    """Return the lowest item id and the number of items for each title containing a regex match."""
    return (
        items.filter(col("title").rlike(pattern))
        .groupBy("title")
        .agg(F.min("item_id").alias("item_id"), count("*").alias("n_items"))
    )

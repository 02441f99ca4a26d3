"""Jobs that sample, balance and split the ratings into training data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from tastemill.config import COUNT_COLUMNS, DatasetConfig
from tastemill.operators.features import (
    PAIR_COLUMNS,
    attach_counts,
    attach_features,
    count_classes,
    label_ratings,
)
from tastemill.operators.negatives import (
    NegativePool,
    balance,
    keep_negatives,
    sample_negatives,
)
from tastemill.operators.sampling import sample_exact
from tastemill.operators.splits import assign_roles, split_by_time, split_by_user
from tastemill.plans.datasets import prepare_datasets
from tastemill.sources.delimited import read_inputs
from tastemill.sources.storage import new_scratch_path
from tastemill.sources.tables import read_table

WORKING_SET_ROWS = 100_000
STRICT_THRESHOLD = 4.0


def sample_interactions(
    spark: SparkSession, data_dir: str, n: int = WORKING_SET_ROWS
) -> DataFrame:
    """Sample exactly ``n`` interactions, with user and item counts computed on the full dataset."""
    ratings = read_table(spark, data_dir, "ratings")
    sampled_df = attach_counts(lambda: sample_exact(label_ratings(ratings), n), ratings)
    return sampled_df.select(*PAIR_COLUMNS, "epoch_s", "label", *COUNT_COLUMNS)


def downsample_negatives(
    spark: SparkSession, data_dir: str, threshold: float = STRICT_THRESHOLD
) -> DataFrame:
    """Label with a strict rating threshold, keep all positives and downsample negatives to match."""
    interactions = label_ratings(read_table(spark, data_dir, "ratings"), threshold)
    return keep_negatives(interactions, count_classes(interactions).first().n_positive)


def dissimilar_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's unseen items that share no genre with any item they have rated."""
    return _build_negative_pool(spark, data_dir, "dissimilar").candidates()


def negative_pool_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate negatives per user and flag users who need the random fallback."""
    pool = _build_negative_pool(spark, data_dir, "dissimilar")
    return pool.sizes.withColumn("pool_share", try_divide("pool_size", lit(pool.size)))


def fallback_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample random unseen items for users who have no genre-dissimilar candidates."""
    return _build_negative_pool(spark, data_dir, "dissimilar").fallback_draws()


def uniform_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample class-balancing negatives from all unseen pairs, with timestamps and features."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    negatives_df = sample_negatives(
        label_ratings(ratings),
        movies,
        _count_negative_deficit(spark, data_dir),
        "uniform",
    )
    negatives_df = attach_features(negatives_df, ratings, movies)
    return negatives_df.select(
        *PAIR_COLUMNS, "label", "epoch_s", *COUNT_COLUMNS, "title"
    )


def liked_profile_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample class-balancing negatives from unseen items dissimilar to each user's liked items."""
    return _build_negative_pool(spark, data_dir, "dissimilar_to_liked").draw(
        _count_negative_deficit(spark, data_dir)
    )


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes by adding genre-dissimilar negatives or dropping surplus negatives."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    balanced_df = attach_features(
        lambda: balance(label_ratings(ratings), movies), ratings, movies
    )
    return balanced_df.select(
        *PAIR_COLUMNS, "label", "observed", "epoch_s", *COUNT_COLUMNS, "title"
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last 180 days of interactions, flagging cold-start and undated rows."""
    return split_by_time(label_ratings(read_table(spark, data_dir, "ratings")))


def user_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the interactions of a random fifth of the users, flagging cold-start rows."""
    return split_by_user(label_ratings(read_table(spark, data_dir, "ratings")))


def holdout_validation_split(
    spark: SparkSession,
    data_dir: str,
    test_size: float = 0.3,
    validation_split: float = 0.3,
) -> DataFrame:
    """Randomly split interactions into training, validation and holdout sets of exact sizes."""
    interactions = label_ratings(read_table(spark, data_dir, "ratings"))
    return assign_roles(interactions, test_size, validation_split).drop("draw")


def prepare_datasets_by_user(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    datasets: DatasetConfig = DatasetConfig(),
) -> DataFrame:
    """Write the balanced, train and test sets using a user-level split and return their rows."""
    return _prepare_dataset(
        spark, data_dir, out_dir, replace(datasets, split_method="user")
    )


def prepare_datasets_by_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    datasets: DatasetConfig = DatasetConfig(),
) -> DataFrame:
    """Write the balanced, train and test sets using a temporal split and return their rows.

    By default, the last 180 days are held out.
    """
    return _prepare_dataset(
        spark, data_dir, out_dir, replace(datasets, split_method="temporal")
    )


def _build_negative_pool(
    spark: SparkSession, data_dir: str, strategy: str
) -> NegativePool:
    interactions = label_ratings(read_table(spark, data_dir, "ratings"))
    return NegativePool(interactions, read_table(spark, data_dir, "movies"), strategy)


def _count_negative_deficit(spark: SparkSession, data_dir: str) -> int:
    return (
        count_classes(label_ratings(read_table(spark, data_dir, "ratings")))
        .first()
        .deficit
    )


def _prepare_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None, config: DatasetConfig
) -> DataFrame:
    base_dir = out_dir or new_scratch_path(spark, "prepared")
    splits = prepare_datasets(
        *read_inputs(spark, data_dir), f"{base_dir}/datasets", config
    )
    combined_df = splits.train.unionByName(splits.test).unionByName(splits.set_aside)
    scaled_col = col("user_count_scaled").alias("scaled")
    return combined_df.select(
        *PAIR_COLUMNS, "label", "observed", "epoch_s", "split", "user_count", scaled_col
    )

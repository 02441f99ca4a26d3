"""Streaming jobs that process available data and stop. Reuse ``out_dir`` to read only new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from tastemill.models.model import EmbeddingModel
from tastemill.sources.runs import RunStore
from tastemill.sources.storage import new_scratch_path
from tastemill.sources.tables import read_table, stream_table
from tastemill.streaming import models, ratings


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest streaming rating lines, quarantine malformed ones, and return per-file line counts."""
    lines_df = stream_table(spark, data_dir, "rating_lines")
    return ratings.start_rating_ingestion_stream(
        lines_df, _resolve_output_dir(spark, out_dir)
    ).finish()


def stream_rating_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the per-user and per-item rating counts."""
    stream_df = stream_table(spark, data_dir, "ratings")
    return ratings.start_rating_counts_stream(
        stream_df, _resolve_output_dir(spark, out_dir)
    ).finish()


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest rating per user-item pair, handling late and duplicate rows."""
    stream_df = stream_table(spark, data_dir, "ratings")
    return ratings.start_latest_ratings_stream(
        stream_df, _resolve_output_dir(spark, out_dir)
    ).finish()


def stream_tag_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each user's set of rated genres, used to sample dissimilar negatives."""
    stream_df = stream_table(spark, data_dir, "ratings")
    movies_df = read_table(spark, data_dir, "movies")
    profiles_df = ratings.start_tag_profiles_stream(
        stream_df, movies_df, _resolve_output_dir(spark, out_dir)
    ).finish()
    return profiles_df.withColumns(
        {"tags": array_join("tags", "|"), "n_tags": size("tags")}
    )


def stream_daily_model_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a daily confusion matrix for the best dot model to monitor model drift."""
    stream_df = stream_table(spark, data_dir, "ratings")
    model = _load_best_dot_model(spark, data_dir)
    return models.start_daily_quality_stream(
        stream_df, model, _resolve_output_dir(spark, out_dir)
    ).finish()


def stream_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each active user's top 10 recommendations, excluding newly rated items."""
    stream_df = stream_table(spark, data_dir, "ratings")
    model = _load_best_dot_model(spark, data_dir)
    return models.start_recommendations_stream(
        stream_df, model, _resolve_output_dir(spark, out_dir)
    ).finish()


def _resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_scratch_path(spark, "stream")


def _load_best_dot_model(spark: SparkSession, data_dir: str) -> EmbeddingModel:
    store = RunStore(spark, data_dir)
    return EmbeddingModel.restore(store, store.best("dot"))

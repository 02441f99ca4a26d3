"""Jobs that ingest raw rating and catalogue lines into tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tastemill.config import ENTITIES
from tastemill.operators.id_maps import ID_MAP_SCHEMA, number_ids
from tastemill.plans import ingest
from tastemill.plans.ingest import MOVIE_FEED, RATING_FEED
from tastemill.session import run_concurrently
from tastemill.sources.delimited import parse_movie_lines, parse_rating_lines
from tastemill.sources.keyed_table import KeyedTable
from tastemill.sources.storage import new_scratch_path
from tastemill.sources.tables import read_table


def ingest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load rating lines into a typed table, quarantine malformed ones, and return a row per line."""
    parsed_df = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    return RATING_FEED.load(
        parsed_df, out_dir or new_scratch_path(spark, "ratings")
    ).drop("file_name")


def ingest_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load Latin-1 catalogue lines into a typed table and quarantine malformed ones."""
    parsed_df = parse_movie_lines(read_table(spark, data_dir, "movie_lines"))
    return MOVIE_FEED.load(parsed_df, out_dir or new_scratch_path(spark, "catalogue"))


def merge_rating_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming lines into the ratings table, keeping the latest per user-item pair."""
    output_dir = out_dir or new_scratch_path(spark, "ratings")
    parsed_df = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    table, _ = run_concurrently(
        spark,
        partial(
            ingest.current_ratings, read_table(spark, data_dir, "ratings"), output_dir
        ),
        partial(RATING_FEED.quarantine, parsed_df, output_dir),
    )
    ingest.merge_ratings(table, parsed_df)
    return table.read()


def merge_catalogue_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the catalogue feed into the catalogue table, keeping the latest line per item."""
    output_dir = out_dir or new_scratch_path(spark, "catalogue")
    parsed_df = parse_movie_lines(read_table(spark, data_dir, "movie_lines"))
    table, _ = run_concurrently(
        spark,
        partial(
            ingest.current_movies, read_table(spark, data_dir, "movies"), output_dir
        ),
        partial(MOVIE_FEED.quarantine, parsed_df, output_dir),
    )
    ingest.merge_movies(table, parsed_df)
    return table.read()


def extend_id_maps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign indices to new user and item IDs without changing existing mappings."""
    output_dir = out_dir or new_scratch_path(spark, "id-maps")
    ratings_df = read_table(spark, data_dir, "ratings")
    incoming_df = parse_rating_lines(
        read_table(spark, data_dir, "rating_lines")
    ).filter("valid")

    def extend_id_map(entity: str) -> DataFrame:
        table = KeyedTable(spark, f"{output_dir}/{entity}_map", ID_MAP_SCHEMA, ["id"])
        if table.version() < 0:
            table.upsert(number_ids(ratings_df, entity))
        table.upsert(number_ids(incoming_df, entity, known=table.read()))
        is_new = col("idx") > table.read(version=0).count()
        return table.read().select(
            lit(entity).alias("entity"), "*", is_new.alias("is_new")
        )

    user_map_df, item_map_df = run_concurrently(
        spark, *[partial(extend_id_map, entity) for entity in ENTITIES]
    )
    return user_map_df.union(item_map_df)

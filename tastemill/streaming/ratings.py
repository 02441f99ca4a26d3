"""Tables maintained incrementally from a stream of ratings or raw rating lines.

Ratings may arrive years late and none may be dropped, so no watermarks are used. Each function
needs its own ``folder`` for tables and checkpoints. ``every`` is the trigger interval passed to
``start``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    isnull,
    sort_array,
)

from tastemill.config import ENTITIES
from tastemill.functions.ratings import event_time, like_label, clean_rating
from tastemill.operators.features import PAIR_COLUMNS, attach_tags
from tastemill.plans.ingest import RATING_PRECEDENCE, get_latest_ratings
from tastemill.sources.delimited import RATING_COLUMNS, parse_rating_lines
from tastemill.sources.keyed_table import KeyedTable
from tastemill.sources.storage import stage, table_path
from tastemill.sources.tables import SCHEMAS
from tastemill.streaming.live_table import LiveTable, for_each_batch, start


def start_rating_ingestion_stream(
    lines_df: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Append valid lines to ``streamed_ratings`` and invalid ones to ``quarantine``, exactly once.

    The live table holds per-file line counts: ``file_name, n_loaded, n_rejected, n_positive``.
    """
    parsed_df = parse_rating_lines(lines_df)
    feature_columns = [
        *RATING_COLUMNS,
        like_label().alias("label"),
        event_time().alias("ts"),
    ]
    outputs = {
        "streamed_ratings": parsed_df.filter("valid").select(
            "file_name", "line_id", *feature_columns
        ),
        "quarantine": parsed_df.filter("NOT valid").select(
            "file_name", "line_id", "line_text"
        ),
    }
    queries = []
    for name, output_df in outputs.items():
        writer = output_df.writeStream.format("parquet").option(
            "path", table_path(folder, name)
        )
        queries.append(start(writer, f"{folder}/checkpoints/{name}", every))

    def summarize_ingestion() -> DataFrame:
        loaded_df, rejected_df = (
            lines_df.sparkSession.read.schema(output_df.schema).parquet(
                table_path(folder, name)
            )
            for name, output_df in outputs.items()
        )
        return (
            loaded_df.unionByName(rejected_df, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                count("label").alias("n_loaded"),
                count_if(isnull("label")).alias("n_rejected"),
                count_if(col("label") == 1).alias("n_positive"),
            )
        )

    return LiveTable(queries, summarize_ingestion)


def start_rating_counts_stream(
    ratings_df: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain ``entity, id, n_ratings, n_positive, last_epoch_s`` for each user and each item."""
    id_columns = [col(f"{entity}_id").alias(entity) for entity in ENTITIES]
    key_columns = ["entity", "id"]
    counts_df = (
        ratings_df.unpivot(["rating", "epoch_s"], id_columns, *key_columns)
        .groupBy(key_columns)
        .agg(
            count(clean_rating()).alias("n_ratings"),
            F.sum(like_label()).alias("n_positive"),
            F.max("epoch_s").alias("last_epoch_s"),
        )
    )
    table = KeyedTable(
        ratings_df.sparkSession,
        f"{folder}/counts",
        counts_df.schema.toDDL(),
        key_columns,
    )
    # Spark keeps the running totals in state and emits the updated ones, so replays are idempotent.
    writer = for_each_batch(counts_df, lambda updated_df, _: table.upsert(updated_df))
    return LiveTable([start(writer, f"{folder}/checkpoints/counts", every)], table.read)


def start_latest_ratings_stream(
    ratings_df: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain the latest rating and its label for each user-item pair.

    The table's precedence rule resolves late-arriving rows, so a micro-batch needs neither
    streaming state nor a read of the stored rows.
    """
    schema = f"{SCHEMAS['ratings']}, label int"
    table = KeyedTable(
        ratings_df.sparkSession,
        f"{folder}/latest",
        schema,
        PAIR_COLUMNS,
        RATING_PRECEDENCE,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            get_latest_ratings(batch_df).withColumn("label", like_label()), batch_id
        )

    writer = for_each_batch(ratings_df, upsert_batch)
    return LiveTable([start(writer, f"{folder}/checkpoints/latest", every)], table.read)


def start_tag_profiles_stream(
    ratings_df: DataFrame, movies_df: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain ``user_id, tags``: the sorted distinct tags of all items in each user's ratings."""
    schema = "user_id bigint, tags array<string>"
    table = KeyedTable(
        ratings_df.sparkSession, f"{folder}/profiles", schema, ["user_id"]
    )

    def build_profiles(tagged_df: DataFrame) -> DataFrame:
        user_tags_df = tagged_df.select(
            "user_id", explode_outer("tags").alias("tag")
        ).distinct()
        return user_tags_df.groupBy("user_id").agg(
            sort_array(collect_list("tag")).alias("tags")
        )

    def merge_profiles(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = build_profiles(
            attach_tags(batch_df.select(PAIR_COLUMNS), movies_df)
        )
        if table.version() >= 0:
            updates_df = stage(updates_df)
            existing_df = table.read(near=updates_df).join(
                updates_df, "user_id", "left_semi"
            )
            updates_df = build_profiles(updates_df.union(existing_df))
        table.upsert(updates_df, batch_id)

    writer = for_each_batch(ratings_df, merge_profiles)
    return LiveTable(
        [start(writer, f"{folder}/checkpoints/profiles", every)], table.read
    )

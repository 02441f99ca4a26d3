"""Ingest feed lines and merge them into the ratings and movies tables.

Every step is idempotent, so it is safe to rerun after an interruption or a duplicate delivery.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tastemill.functions.ratings import clean_rating
from tastemill.operators.features import PAIR_COLUMNS
from tastemill.operators.ordering import top_k
from tastemill.session import run_concurrently
from tastemill.sources.delimited import MOVIE_COLUMNS, RATING_COLUMNS, get_latest_movies
from tastemill.sources.keyed_table import KeyedTable
from tastemill.sources.storage import exists, stage, table_path
from tastemill.sources.tables import SCHEMAS

# For each user-item pair, keep the latest rating, then the highest. Nulls rank lowest in both.
RATING_PRECEDENCE = ("epoch_s", "rating")


@dataclass(frozen=True)
class Feed:
    """An input feed, defined by its line key columns, raw line column and parsed fields."""

    name: str
    line_key: Sequence[str]
    raw: str
    fields: Sequence[str]

    def load(self, parsed: DataFrame, folder: str) -> DataFrame:
        """Store valid lines as typed rows, quarantine the rest, and return all stored lines."""
        valid_df = parsed.filter("valid").select(*self.line_key, *self.fields)
        loaded_df, rejected_df = run_concurrently(
            parsed.sparkSession,
            partial(self._append_new, valid_df, folder, f"loaded_{self.name}"),
            partial(self.quarantine, parsed, folder),
        )
        rejected_df = rejected_df.drop(self.raw).withColumn("valid", lit(False))
        loaded_df = loaded_df.withColumn("valid", lit(True))
        return rejected_df.unionByName(loaded_df, allowMissingColumns=True)

    def quarantine(self, parsed: DataFrame, folder: str) -> DataFrame:
        """Store invalid lines in raw form and return all lines quarantined so far."""
        invalid_df = parsed.filter("NOT valid").select(*self.line_key, self.raw)
        return self._append_new(invalid_df, folder, f"rejected_{self.name}")

    def _append_new(self, lines: DataFrame, folder: str, table_name: str) -> DataFrame:
        spark = lines.sparkSession
        path = table_path(folder, table_name)
        reader = spark.read.schema(lines.schema)
        join_keys = list(self.line_key)
        if exists(spark, path):
            # Semi-join first so that a small batch does not shuffle the stored table.
            duplicates = reader.parquet(path).join(lines, join_keys, "left_semi")
            lines = lines.join(duplicates, join_keys, "left_anti")
        lines.write.mode("append").parquet(path)
        return reader.parquet(path)


RATING_FEED = Feed("ratings", ["file_name", "line_id"], "line_text", RATING_COLUMNS)
MOVIE_FEED = Feed("movies", ["line_id"], "line_bytes", MOVIE_COLUMNS)


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user-item pair, replacing NaN with null."""
    # Lead with a hash of the pair: Spark sorts fastest when the first key resolves most comparisons.
    hashed = ratings.withColumns(
        {"rating": clean_rating(), "pair": F.hash(*PAIR_COLUMNS)}
    )
    latest_first = [desc_nulls_last(column) for column in RATING_PRECEDENCE]
    return top_k(hashed, ["pair", *PAIR_COLUMNS], latest_first, 1).select(
        *RATING_COLUMNS
    )


def current_ratings(initial: DataFrame, folder: str) -> KeyedTable:
    """Open the ratings table (one row per user-item pair), seeding it from ``initial`` if new."""
    return _open_keyed_table(
        get_latest_ratings(initial), folder, "ratings", PAIR_COLUMNS
    )


def current_movies(initial: DataFrame, folder: str) -> KeyedTable:
    """Open the movies table, seeding it from ``initial`` if new."""
    return _open_keyed_table(initial, folder, "movies", ["item_id"])


def merge_ratings(table: KeyedTable, parsed: DataFrame) -> None:
    """Upsert valid rating lines. Late-arriving data never overwrites a newer rating."""
    precedence = struct(*RATING_PRECEDENCE)
    _upsert_changes(
        table,
        get_latest_ratings(parsed.filter("valid")),
        precedence,
        precedence > col("stored"),
    )


def merge_movies(table: KeyedTable, parsed: DataFrame) -> None:
    """Upsert valid movie lines, taking both title and genres from each item's latest line."""
    values = struct("title", "genres")
    _upsert_changes(table, get_latest_movies(parsed), values, values != col("stored"))


def _open_keyed_table(
    initial: DataFrame, folder: str, name: str, keys: list[str]
) -> KeyedTable:
    """Open a keyed table, seeding it from ``initial`` if new.

    ``outcome`` records each row's last change: 'inserted', 'updated', or 'kept' if never changed.
    """
    schema = f"{SCHEMAS[name]}, outcome string"
    table = KeyedTable(initial.sparkSession, f"{folder}/current_{name}", schema, keys)
    table.upsert(initial.withColumn("outcome", lit("kept")), version=0)
    return table


def _upsert_changes(
    table: KeyedTable, incoming: DataFrame, compare_expr: Column, should_update: Column
) -> None:
    """Upsert the incoming rows that are new or satisfy ``should_update``.

    The condition can reference ``stored``, the value of ``compare_expr`` on the existing row.
    """
    incoming = stage(incoming)
    matched = table.read(near=incoming).join(incoming, table.keys, "left_semi")
    stored = matched.select(*table.keys, compare_expr.alias("stored"))
    outcome = when(isnull("stored"), "inserted").when(should_update, "updated")
    changes = incoming.join(stored, table.keys, "left").withColumn("outcome", outcome)
    table.upsert(changes.filter(isnotnull("outcome")).drop("stored"))

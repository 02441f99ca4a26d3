"""Expressions over the raw columns ``rating``, ``epoch_s`` and ``genres``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    date_from_unix_date,
    expr,
    floor,
    isnan,
    lit,
    sort_array,
    split,
    when,
)

from tastemill.config import LIKE_THRESHOLD

SECONDS_PER_DAY = 86_400


def clean_rating() -> Column:
    """Return ``rating`` with NaN normalized to null."""
    return when(~isnan("rating"), col("rating"))


def like_label(threshold: float = LIKE_THRESHOLD) -> Column:
    """Return 1 if the rating is at least ``threshold``, or 0 if it is lower or missing."""
    return when(clean_rating() >= threshold, 1).otherwise(0)


def event_time() -> Column:
    """Convert ``epoch_s`` to a UTC timestamp, regardless of the session time zone."""
    return expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' + try_multiply(INTERVAL 1 SECOND, epoch_s)"
    )


def event_date() -> Column:
    """Convert ``epoch_s`` to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor(col("epoch_s") / SECONDS_PER_DAY).try_cast("int"))


def tag_set() -> Column:
    """Split ``genres`` into sorted, distinct, non-empty tags, without trimming or case folding."""
    tags = split(coalesce("genres", lit("")), r"\|")
    return sort_array(array_distinct(array_remove(tags, "")))

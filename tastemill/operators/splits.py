"""Train/test splits. Every split labels rows without dropping any."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from tastemill.config import SEED, TEST_DAYS, TEST_USER_RATIO
from tastemill.functions.draws import random_key
from tastemill.functions.ratings import SECONDS_PER_DAY
from tastemill.operators.joins import flag_members
from tastemill.operators.sampling import ShuffledRows, stage_with_draw_keys
from tastemill.session import run_concurrently


def in_last_days(df: DataFrame, days: int = TEST_DAYS) -> Column:
    """Return whether ``epoch_s`` is within ``days`` of the latest in ``df``; null if it is null."""
    max_epoch_s = df.agg(F.max("epoch_s")).first()[0] or 0
    return col("epoch_s") >= max_epoch_s - days * SECONDS_PER_DAY


def split_by_time(df: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Add ``split``: 'test' for the last ``test_days`` and 'train' for earlier rows.

    Rows with a null timestamp are labeled 'undated'. Test rows whose user or item does not appear
    in the training set are labeled 'cold' (cold start).
    """
    is_recent = in_last_days(df, test_days)
    undated_df = df.filter(isnull("epoch_s")).withColumn("split", lit("undated"))
    dated_df = _label_splits(
        df.filter(~is_recent), df.filter(is_recent), ["user_id", "item_id"]
    )
    return dated_df.unionByName(undated_df)


def split_by_user(
    df: DataFrame, ratio: float = TEST_USER_RATIO, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'test' for all rows of exactly ``ratio`` of the users, 'train' for the rest.

    Test rows whose item does not appear in the training set are labeled 'cold' (cold start). Rows
    are assigned by a hash of ``user_id``, which avoids a join against a list of users.
    """
    draw_key = random_key(seed, "user split", "user_id")
    users = ShuffledRows(df.select("user_id").distinct().select(draw_key.alias("draw")))
    is_test = draw_key < users.cut(round(_to_exact_fraction(ratio) * users.count))
    return _label_splits(df.filter(~is_test), df.filter(is_test), ["item_id"])


def assign_roles(
    df: DataFrame, test_size: float, validation_split: float, seed: int = SEED
) -> DataFrame:
    """Shuffle rows and add their ``draw`` key and ``role``; see ``split_into_roles``."""
    return split_into_roles(shuffle_for_roles(df, seed), test_size, validation_split)


def shuffle_for_roles(df: DataFrame, seed: int = SEED) -> ShuffledRows:
    """Shuffle rows once for reuse across ``split_into_roles`` calls."""
    return ShuffledRows(stage_with_draw_keys(df, seed, "roles"), is_staged=True)


def split_into_roles(
    shuffled: ShuffledRows, test_size: float, validation_split: float
) -> DataFrame:
    """Add ``role``: 'fit', 'validation' or 'holdout', with exact split sizes.

    A ``test_size`` fraction of the rows, rounded up, is held out. Of the rest, a fraction of
    ``1 - validation_split``, rounded down, is used for fitting and the remainder for validation.
    """
    n_train = shuffled.count - math.ceil(_to_exact_fraction(test_size) * shuffled.count)
    n_fit = math.floor((1 - _to_exact_fraction(validation_split)) * n_train)
    threshold_jobs = [partial(shuffled.cut, n) for n in (n_fit, n_train)]
    fit_end, validation_end = run_concurrently(
        shuffled.rows.sparkSession, *threshold_jobs
    )
    draw_key = col("draw")
    role = (
        when(draw_key < fit_end, "fit")
        .when(draw_key < validation_end, "validation")
        .otherwise("holdout")
    )
    return shuffled.rows.withColumn("role", role)


def _label_splits(
    train_df: DataFrame, test_df: DataFrame, required_keys: list[str]
) -> DataFrame:
    """Label and union both splits; a test row is 'cold' if any required key is not in ``train_df``."""
    flag_cols = [f"_known_{key}" for key in required_keys]
    for key, flag_col in zip(required_keys, flag_cols):
        test_df = flag_members(test_df, train_df, key, flag_col)
    test_df = test_df.withColumn(
        "split", expr(f"if({' AND '.join(flag_cols)}, 'test', 'cold')")
    )
    return train_df.withColumn("split", lit("train")).unionByName(
        test_df.drop(*flag_cols)
    )


def _to_exact_fraction(ratio: float) -> Fraction:
    """Convert via the decimal string to avoid floating-point error, so 0.3 is exactly 3/10."""
    return Fraction(str(ratio))

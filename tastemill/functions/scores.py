"""Expressions over the prediction columns ``score`` and ``label``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, exp, greatest, isnan, least, lit, log, when

from tastemill.config import DECISION_THRESHOLD

# Scores are clipped to [SCORE_CLIP, 1 - SCORE_CLIP] to avoid log(0).
SCORE_CLIP = 1e-7


def has_valid_score() -> Column:
    """Return whether ``score`` is neither null nor NaN. Spark sorts NaN above every number."""
    return col("score").isNotNull() & ~isnan("score")


def predicted_class(threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if the score is at least ``threshold``, 0 if lower, or null if it is null or NaN."""
    return when(has_valid_score(), (col("score") >= threshold).cast("int"))


def cross_entropy() -> Column:
    """Return the per-row binary cross-entropy, or null if the score is null or NaN."""
    lower_clipped = greatest(col("score").cast("double"), lit(SCORE_CLIP))
    prob = least(lower_clipped, lit(1 - SCORE_CLIP))
    return when(
        has_valid_score(), -log(when(col("label") == 1, prob).otherwise(1 - prob))
    )


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability."""
    return 1 / (1 + exp(-logit))

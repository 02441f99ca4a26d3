"""Binary classification metrics for predictions with a ``label`` (0 or 1) and a ``score``.

Rows without a valid score are excluded, and a rate is null if its class is absent. Curves are
exact: scores are compared as stored, never binned. ``groups`` are additional grouping columns, such
as ``run_id``, and must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tastemill.config import DECISION_THRESHOLD
from tastemill.functions.scores import cross_entropy, has_valid_score, predicted_class
from tastemill.operators.ordering import BucketedOrder, magnitude_bucket

# Maps each confusion matrix cell to (label, predicted class).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def compute_loss_and_accuracy(
    predictions: DataFrame,
    groups: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return ``n_scored``, ``n_unscored``, ``accuracy`` and mean cross-entropy ``loss``."""
    return predictions.groupBy(*groups).agg(
        count_if(has_valid_score()).alias("n_scored"),
        count_if(~has_valid_score()).alias("n_unscored"),
        avg((predicted_class(threshold) == col("label")).cast("int")).alias("accuracy"),
        avg(cross_entropy()).alias("loss"),
    )


def compare_on_shared_rows(
    predictions: DataFrame,
    baseline: DataFrame,
    keys: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compare each group with ``baseline`` on the labelled ``keys`` that both have scored.

    Returns ``n_shared``, both accuracies, ``n_wins`` (only the group is correct), ``n_losses``
    (only the baseline is correct) and McNemar's ``z``, where ``|z| > 2`` indicates a significant
    difference. Duplicate rows count once, using their highest score.
    """

    def evaluate(df: DataFrame, name: str, *group_cols: str) -> DataFrame:
        is_correct = (F.max(predicted_class()) == col("label")).cast("int").alias(name)
        return (
            df.filter(has_valid_score())
            .groupBy(*group_cols, *keys, "label")
            .agg(is_correct)
        )

    joined = evaluate(predictions, "own", *groups).join(
        evaluate(baseline, "rival"), [*keys, "label"]
    )
    metrics = joined.groupBy(*groups).agg(
        count("*").alias("n_shared"),
        avg("own").alias("accuracy"),
        avg("rival").alias("rival_accuracy"),
        expr("count_if(own > rival) AS n_wins"),
        expr("count_if(own < rival) AS n_losses"),
    )
    return metrics.withColumn(
        "z", expr("try_divide(n_wins - n_losses, sqrt(n_wins + n_losses))")
    )


def confusion_counts(threshold: float = DECISION_THRESHOLD) -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    predicted = predicted_class(threshold)
    return [
        count_if((col("label") == label) & (predicted == prediction)).alias(cell)
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]


def confusion_matrix(
    predictions: DataFrame,
    groups: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return four rows of ``cell, n_rows, share`` per group, including empty cells."""
    counts = (
        predictions.filter(has_valid_score())
        .groupBy(*groups)
        .agg(count("*").alias("total"), *confusion_counts(threshold))
    )
    return counts.unpivot(
        [*groups, "total"], list(CONFUSION_CELLS), "cell", "n_rows"
    ).select(*groups, "cell", "n_rows", try_divide("n_rows", "total").alias("share"))


def roc_auc(
    predictions: DataFrame,
    groups: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return ``n_positive``, ``n_negative``, ``accuracy`` and ROC ``auc``; ties count as half."""
    order = _order_by_threshold_desc(groups)
    correct_sql = f"if(threshold >= {threshold}D, positives, negatives) AS n_right"
    ties_sql = "positives / 2 * negatives AS won"
    df = order.bucketed(
        _count_labels_per_score(predictions, groups).selectExpr(
            "*", correct_sql, ties_sql
        )
    )
    # Count concordant pairs within each bucket first, then across buckets.
    for keys, window in order.levels():
        positives_above = (F.sum("positives").over(window) - col("positives")).cast(
            "double"
        )
        df = df.withColumn("won", col("won") + positives_above * col("negatives"))
        sums = [
            F.sum(name).alias(name)
            for name in ("positives", "negatives", "n_right", "won")
        ]
        df = df.groupBy(keys).agg(*sums)
    return df.selectExpr(
        *groups,
        "positives AS n_positive",
        "negatives AS n_negative",
        "n_right / (positives + negatives) AS accuracy",
        "try_divide(won, double(positives) * negatives) AS auc",
    )


def roc_curve(
    predictions: DataFrame, groups: Sequence[str] = (), drop_intermediate: bool = True
) -> DataFrame:
    """Return ``point_no, threshold, fpr, tpr``, numbered by descending score from the origin (0).

    ``drop_intermediate`` drops interior points whose incoming and outgoing steps are equal.
    """
    order = _order_by_threshold_desc(groups)
    counts = _count_labels_per_score(predictions, groups).withColumn("kept", lit(1))
    if drop_intermediate:
        same_step = expr(
            "positives <=> next_positives AND negatives <=> next_negatives"
        )
        counts = order.with_next(counts, "positives", "negatives")
        counts = counts.withColumn("kept", (col("is_first") | ~same_step).cast("int"))
    points = order.running_totals(counts, "positives", "negatives", "kept").filter(
        "kept = 1"
    )
    rates = {"fpr": _cumulative_rate("negatives"), "tpr": _cumulative_rate("positives")}
    origin = {name: rate * 0 for name, rate in rates.items()}
    return _number_curve_points(points, groups, rates, origin)


def precision_recall_curve(
    predictions: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Return ``point_no, threshold, precision_value, recall_value`` for every distinct score.

    Point 0 has a null threshold, precision 1 and recall 0.
    """
    counts = _count_labels_per_score(predictions, groups).withColumn("kept", lit(1))
    points = _order_by_threshold_desc(groups).running_totals(
        counts, "positives", "negatives", "kept"
    )
    rates = {
        "precision_value": _precision(),
        "recall_value": _cumulative_rate("positives"),
    }
    origin = {"precision_value": lit(1.0), "recall_value": lit(0.0)}
    return _number_curve_points(points, groups, rates, origin)


def compute_downsampled_curves(
    predictions: DataFrame, groups: Sequence[str] = (), steps: int = 100
) -> DataFrame:
    """Sample the ROC and precision-recall curves at ``steps`` score quantiles, for plotting."""
    cumulative = "(positives_so_far + negatives_so_far)"
    total = "(positives_total + negatives_total)"
    first_step = expr(
        f"({cumulative} - positives - negatives) * {steps} div {total} + 1"
    ).cast("int")
    last_step = expr(f"{cumulative} * {steps} div {total}").cast("int")
    return (
        _order_by_threshold_desc(groups)
        .running_totals(
            _count_labels_per_score(predictions, groups), "positives", "negatives"
        )
        .filter(first_step <= last_step)
        .select(
            *groups,
            explode(sequence(first_step, last_step)).alias("step"),
            "threshold",
            _cumulative_rate("negatives").alias("fpr"),
            _cumulative_rate("positives").alias("tpr"),
            _precision().alias("precision_value"),
        )
    )


def _count_labels_per_score(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    return (
        predictions.filter(has_valid_score())
        .groupBy(*groups, col("score").alias("threshold"))
        .agg(
            count_if(col("label") == 1).alias("positives"),
            count_if(col("label") == 0).alias("negatives"),
        )
    )


def _order_by_threshold_desc(groups: Sequence[str]) -> BucketedOrder:
    return BucketedOrder(
        groups, "threshold", magnitude_bucket("threshold"), descending=True
    )


def _cumulative_rate(count_col: str) -> Column:
    return try_divide(f"{count_col}_so_far", f"{count_col}_total")


def _precision() -> Column:
    return expr("positives_so_far / (positives_so_far + negatives_so_far)")


def _number_curve_points(
    points: DataFrame,
    groups: Sequence[str],
    rates: dict[str, Column],
    origin: dict[str, Column],
) -> DataFrame:
    """Number the curve points, emitting the origin with the first one to avoid a second pass."""

    def build_point(
        point_no: Column, threshold: Column, values: dict[str, Column]
    ) -> Column:
        fields = [value.alias(name) for name, value in values.items()]
        return struct(point_no.alias("point_no"), threshold.alias("threshold"), *fields)

    point = build_point(col("kept_so_far"), col("threshold"), rates)
    origin_point = build_point(lit(0), lit(None), origin)
    point_array = when(col("kept_so_far") == 1, array(origin_point, point)).otherwise(
        array(point)
    )
    return points.select(*groups, inline(point_array))

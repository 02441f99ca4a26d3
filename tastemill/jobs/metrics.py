"""Jobs that compute evaluation metrics from each stored run's hold-out predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr

from tastemill.config import MAX_K, TOP_K
from tastemill.operators import classification_metrics as classes
from tastemill.operators import ranking_metrics as ranking
from tastemill.operators.features import explode_tags, count_ratings
from tastemill.sources.runs import RunStore
from tastemill.sources.tables import read_table

_RUN = ["run_id"]


def loss_and_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy loss and accuracy per run."""
    return classes.compute_loss_and_accuracy(_load_predictions(spark, data_dir), _RUN)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix at the 0.5 threshold, as counts and proportions."""
    return classes.confusion_matrix(_load_predictions(spark, data_dir), _RUN)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC curve, dropping redundant points."""
    return classes.roc_curve(_load_predictions(spark, data_dir), _RUN)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run."""
    return classes.roc_auc(_load_predictions(spark, data_dir), _RUN).drop("accuracy")


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision and recall at every distinct score threshold."""
    return classes.precision_recall_curve(_load_predictions(spark, data_dir), _RUN)


def approx_roc_curve(spark: SparkSession, data_dir: str, steps: int = 100) -> DataFrame:
    """Downsample each run's ROC and precision-recall curves to ``steps`` points for plotting."""
    return classes.compute_downsampled_curves(
        _load_predictions(spark, data_dir), _RUN, steps
    )


def metrics_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and ROC AUC per run and genre to show where a model underperforms."""
    predictions_df = _load_predictions(spark, data_dir)
    tagged_df = explode_tags(predictions_df, read_table(spark, data_dir, "movies"))
    return classes.roc_auc(tagged_df, [*_RUN, "tag"]).selectExpr(
        *_RUN, "tag", "n_positive + n_negative AS n_rows", "accuracy", "auc"
    )


def top_k_running_precision(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` predictions per run and user, with the precision at each rank."""
    ranked_df = ranking.running_precision(_load_predictions(spark, data_dir), k, _RUN)
    return ranked_df.select(
        *_RUN,
        "user_id",
        "rank",
        "item_id",
        "label",
        "score",
        "hits",
        "precision_at_rank",
    )


def map_at_k(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Compute each run's mean average precision over the top ``k`` predictions per user."""
    return ranking.map_at_k(_load_predictions(spark, data_dir), k, _RUN)


def map_at_k_tied(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Compute MAP@k per run, treating tied scores as a single threshold."""
    metrics_df = ranking.map_at_k(
        _load_predictions(spark, data_dir), k, _RUN, tied=True
    )
    return metrics_df.withColumnRenamed("map_at_k", "map_tied")


def map_curve(spark: SparkSession, data_dir: str, max_k: int = MAX_K) -> DataFrame:
    """Compute MAP@k per run for every k from 1 to ``max_k``."""
    return ranking.map_curve(_load_predictions(spark, data_dir), max_k, _RUN)


def map_by_user_activity(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Compute MAP@k per run, grouping users into power-of-two buckets by rating count."""
    user_ap_df = ranking.average_precision(_load_predictions(spark, data_dir), k, _RUN)
    user_counts_df = count_ratings(read_table(spark, data_dir, "ratings"), "user")
    activity_bucket = expr(
        "if(user_count > 0, shiftleft(1L, length(bin(user_count)) - 1), 0) AS band"
    )
    return (
        user_ap_df.join(user_counts_df, "user_id", "left")
        .groupBy(*_RUN, activity_bucket)
        .agg(count("*").alias("n_users"), avg("ap").alias(f"map_at_{k}"))
    )


def compare_runs_by_user(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Compare runs pairwise on per-user AP@k to show whether a gain holds across users."""
    return ranking.compare_runs(_load_predictions(spark, data_dir), k)


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return RunStore(spark, data_dir).table("predictions")

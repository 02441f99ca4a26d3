"""Build evaluation reports and chart data for stored runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    nanvl,
    posexplode,
    regexp_extract,
)

from tastemill.config import (
    MAP_KINDS,
    MAX_K,
    MODEL_TYPES,
    TITLE_PATTERN,
    TOP_K,
    require_choice,
)
from tastemill.models.model import EmbeddingModel
from tastemill.operators import classification_metrics as classes
from tastemill.operators import ranking_metrics as ranking
from tastemill.operators.features import (
    PAIR_COLUMNS,
    find_matching_titles,
    compute_item_popularity,
)
from tastemill.operators.joins import sized
from tastemill.operators.ordering import number_rows
from tastemill.operators.projection import principal_map
from tastemill.operators.similarity import group_similarity
from tastemill.operators.tsne import tsne_map
from tastemill.session import run_concurrently
from tastemill.sources.runs import RunStore, Trial
from tastemill.sources.storage import short_lived_files, stage, write_table
from tastemill.sources.tables import create_small_df

SUMMARY_SCHEMA = "metric string, run_id bigint, value double"
ITEM_MAPS = dict(zip(MAP_KINDS, (tsne_map, principal_map)))

# history_{model_type}_{embedding_size}_{epochs}_{batch_size}_{test_size}_{validation_split}.pkl
_HISTORY_FILE_PATTERN = (
    rf"\Ahistory_({'|'.join(MODEL_TYPES)})"
    r"_([0-9]{1,9})_[0-9]{1,9}_([0-9]{1,9})_0\.[0-9]{2}_0\.[0-9]{2}\.pkl\z"
)
_CURVE_LABELS = ["model_type", "embedding_size", "batch_size"]


def item_map(
    item_factors: DataFrame,
    items: DataFrame,
    pattern: str = TITLE_PATTERN,
    projection_fn: Callable[[DataFrame, str], DataFrame] = principal_map,
) -> DataFrame:
    """Project item embeddings to 2D and return ``item_id, x, y, is_match, log_count``.

    ``items`` is the output of ``compute_item_popularity``.
    """
    matches = find_matching_titles(items, pattern).select("item_id", "n_items")
    return (
        projection_fn(item_factors, "item_id")
        .join(items.select("item_id", "log_count"), "item_id", "left")
        .join(matches, "item_id", "left")
        .select(
            "item_id", "x", "y", isnotnull("n_items").alias("is_match"), "log_count"
        )
    )


def select_series_vectors(
    item_factors: DataFrame, items: DataFrame, pattern: str
) -> DataFrame:
    """Return the vectors of items whose title matches ``pattern``, deduplicated by title."""
    return item_factors.join(
        sized(find_matching_titles(items, pattern).select("item_id")), "item_id"
    )


def write_report(
    store: RunStore,
    trial: Trial,
    ratings: DataFrame,
    movies: DataFrame,
    folder: str,
    max_k: int = MAX_K,
    pattern: str = TITLE_PATTERN,
    map_kind: str = "linear",
) -> DataFrame:
    """Write all diagnostics for one run to a subfolder named after its parameters.

    Returns the ``summary`` table (``metric, run_id, value``). Undefined metrics are null.
    """
    require_choice("map_kind", map_kind, MAP_KINDS)
    spark, folder, projection_fn = (
        store.spark,
        f"{folder}/{build_report_name(trial)}",
        ITEM_MAPS[map_kind],
    )
    predictions = store.table("predictions").filter(col("run_id") == trial.run_id)
    vectors = store.artifact("item_factors", trial)
    items = stage(compute_item_popularity(ratings, movies))

    def write_metric(
        name: str, metric_fn: Callable[..., DataFrame], **options
    ) -> DataFrame:
        return write_table(
            metric_fn(predictions, groups=["run_id"], **options), folder, name
        )

    map_rows, confusion_rows, class_metrics, similarity, *_ = run_concurrently(
        spark,
        lambda: write_metric("map_curve", ranking.map_curve, max_k=max_k).collect(),
        lambda: write_metric("confusion_matrix", classes.confusion_matrix).collect(),
        lambda: classes.roc_auc(predictions, ["run_id"]).first(),
        lambda: group_similarity(
            select_series_vectors(vectors, items, pattern)
        ).first(),
        partial(write_metric, "roc_curve", classes.roc_curve),
        partial(write_metric, "precision_recall", classes.precision_recall_curve),
        lambda: write_table(
            item_map(vectors, items, pattern, projection_fn), folder, "item_map"
        ),
    )
    summary = {
        **{f"map_{k}": None for k in range(1, max_k + 1)},
        **{f"map_{row.k}": row.map_at_k for row in map_rows},
        **dict.fromkeys(classes.CONFUSION_CELLS, 0.0),
        **{row.cell: float(row.n_rows) for row in confusion_rows},
        "accuracy": class_metrics.accuracy if class_metrics else None,
        "auc": class_metrics.auc if class_metrics else None,
        "title_similarity": similarity.mean_abs_cosine,
    }
    rows = [(metric, trial.run_id, value) for metric, value in summary.items()]
    return write_table(
        create_small_df(spark, SUMMARY_SCHEMA, rows).coalesce(1), folder, "summary"
    )


def build_report_name(trial: Trial) -> str:
    """Build a folder name from the run's parameters, suffixed with its id for uniqueness."""
    return f"{trial.params.name}_run{trial.run_id}"


def write_test_report(
    store: RunStore, trial: Trial | None, test_df: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write a run's ``test_predictions`` and ``test_metrics``, including its holdout metrics.

    The holdout set was used for model selection, so only the test metrics are unbiased.
    """
    with short_lived_files(store.spark):
        scored = EmbeddingModel.restore(store, trial).transform(test_df)
        scored = write_table(
            scored.select(*PAIR_COLUMNS, "label", "observed", "score"),
            folder,
            "test_predictions",
        )
        run_id = lit(trial.run_id if trial else 0).cast("bigint")
        test_metrics, holdout_metrics = (
            compute_summary_metrics(df.withColumn("run_id", run_id), "run_id")
            for df in (scored, store.artifact("predictions", trial))
        )
        renames = {name: f"holdout_{name}" for name in holdout_metrics.columns[1:]}
        metrics = test_metrics.join(
            holdout_metrics.withColumnsRenamed(renames), "run_id", "left"
        )
        return scored, write_table(metrics, folder, "test_metrics")


def compute_summary_metrics(
    predictions: DataFrame, group_col: str, k: int = TOP_K
) -> DataFrame:
    """Compute class counts, accuracy, ROC AUC and MAP@k, grouped by ``group_col``."""
    class_metrics = classes.roc_auc(predictions, [group_col])
    map_scores = ranking.map_at_k(predictions, k, [group_col]).withColumnRenamed(
        "map_at_k", f"map_at_{k}"
    )
    return class_metrics.join(map_scores, group_col)


def export_leaderboard(
    store: RunStore, folder: str, k: int = TOP_K, run_ids: Sequence[int] | None = None
) -> DataFrame:
    """Write MAP@k for ``run_ids`` (default: all) to ``leaderboard.csv``, ascending, and return it."""
    scores = ranking.map_at_k(
        store.table("predictions").filter(_run_id_filter(run_ids)), k, ["run_id"]
    )
    runs = (
        store.log()
        .select("run_id", "model_type", "embedding_size")
        .join(scores, "run_id")
    )
    # Round so that floating-point error, which depends on summation order, cannot break ties.
    leaderboard, _ = number_rows(
        runs, [F.round("map_at_k", 12), "run_id"], "position", start=1
    )
    leaderboard = leaderboard.withColumn("position", expr("int(position)"))
    leaderboard = leaderboard.withColumnRenamed("map_at_k", f"map_at_{k}")
    path = f"{folder}/leaderboard.csv"
    leaderboard.coalesce(1).sortWithinPartitions("position").write.csv(
        path, "overwrite", header=True
    )
    return store.spark.read.csv(path, leaderboard.schema, header=True)


def curves_from_files(histories: DataFrame) -> DataFrame:
    """Return validation curves per history file, with labels parsed from the file name.

    Files that do not match the naming pattern are skipped.
    """
    model_type, size, batch = (
        regexp_extract("file_name", _HISTORY_FILE_PATTERN, n) for n in (1, 2, 3)
    )
    return (
        histories.filter(col("file_name").rlike(_HISTORY_FILE_PATTERN))
        .unpivot("file_name", ["val_loss", "val_accuracy"], "metric", "values")
        .select("file_name", "metric", posexplode("values").alias("epoch", "value"))
        .withColumns({"epoch": col("epoch") + 1, "value": nanvl("value", lit(None))})
        .withColumns(
            dict(zip(_CURVE_LABELS, [model_type, size.cast("int"), batch.cast("int")]))
        )
    )


def curves_from_runs(
    store: RunStore, run_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return validation curves for ``run_ids`` (default: all), with labels from the trial log."""
    return (
        store.table("epoch_metrics")
        .filter((col("role") == "validation") & _run_id_filter(run_ids))
        .withColumnsRenamed({"loss": "val_loss", "accuracy": "val_accuracy"})
        .unpivot(["run_id", "epoch"], ["val_loss", "val_accuracy"], "metric", "value")
        .join(store.log(), "run_id")
        .select("run_id", "metric", "epoch", "value", *_CURVE_LABELS)
    )


def _run_id_filter(run_ids: Sequence[int] | None) -> Column:
    return lit(True) if run_ids is None else col("run_id").isin(list(run_ids))

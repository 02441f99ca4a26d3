import math
import shutil
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tastemill.config import MODEL_TYPES, RunParams
from tastemill.jobs.recommendations import recommend_best_run
from tastemill.models.model import EmbeddingModel
from tastemill.models.network import (
    VECTOR_RATE,
    Gradients,
    Network,
    TrainingPass,
    train_passes,
)
from tastemill.models.schedule import MergeSchedule, count_blocks
from tastemill.models.training import TrainingDivergedError, EmbeddingTrainer
from tastemill.operators.blocks import BLOCK_ROWS_SETTING
from tastemill.operators.classification_metrics import compute_loss_and_accuracy
from tastemill.operators.features import label_ratings
from tastemill.operators.scaling import QuantileScalerModel
from tastemill.operators.splits import assign_roles
from tastemill.sources.runs import RunStore, Trial
from tastemill.sources.tables import read_table
from tests.helpers import compute_roc_auc, assert_same_rows, collect_sorted_rows

SCALER = QuantileScalerModel({"user_count": [0, 50]})
SLOW = pytest.mark.slow
SMALL_RUN_PARAMS = RunParams("deep", embedding_size=4, batch_size=32, epochs=3)


def make_clustered_ratings(spark, n_users=200, n_items=100):
    """Build ratings where users like only their cluster's items, so per-ID means have no signal."""
    ratings_df = (
        spark.range(n_users * n_items)
        .filter("pmod(hash(id), 5) < 2")
        .selectExpr(f"id div {n_items} AS user_id", f"id % {n_items} AS item_id")
        .withColumn("user_count", expr("user_id % 37"))
        .withColumn("label", expr("int(user_id % 4 = item_id % 4)"))
    )
    return assign_roles(ratings_df, test_size=0.15, validation_split=0.1)


def compute_holdout_aucs(spark, n_users, model_type, block_counts):
    ratings_df = make_clustered_ratings(spark, n_users, n_items=400)
    aucs = []
    params = RunParams(model_type, embedding_size=32, batch_size=32, epochs=5)
    for n_blocks in block_counts:
        model = EmbeddingTrainer(params, SCALER, n_blocks=n_blocks).fit(ratings_df)
        holdout_pdf = model.transform(ratings_df.filter("role = 'holdout'")).toPandas()
        aucs.append(compute_roc_auc(holdout_pdf.label, holdout_pdf.score))
    return aucs


@pytest.mark.parametrize("model_type", MODEL_TYPES)
def test_gradients_match_finite_differences(model_type):
    rng, n = np.random.default_rng(0), 5
    network = Network(model_type, 3, n_meta=2 * (model_type == "hybrid"))
    weights = rng.normal(0, 0.3, network.n_weights)
    pairs = rng.normal(size=(n, 2, 3))
    meta = rng.random((n, network.n_meta))
    labels = np.array([1.0, 0, 1, 1, 0])
    widths = {"deep": [6, 64], "hybrid": [6, 64, 32]}.get(model_type, [])
    masks = [(rng.random((n, width)) > 0.3) / 0.7 for width in widths]

    def compute_loss():
        dropout_masks = masks or [1, 1]
        logits = (pairs[:, 0] * pairs[:, 1]).sum(axis=1)
        activations = np.hstack([pairs.reshape(n, -1) * dropout_masks[0], meta])
        for depth, (kernel, bias) in enumerate(network.layers(weights)):
            activations = (
                activations.clip(min=0) * dropout_masks[depth] if depth else activations
            ) @ kernel + bias
            logits = activations[:, 0]
        return (np.logaddexp(0, logits) - labels * logits).sum()

    def estimate_gradients(values):
        for i, original in enumerate(values.copy()):
            values[i] = original + 1e-6
            loss_plus = compute_loss()
            values[i] = original - 1e-6
            yield (loss_plus - compute_loss()) / 2e-6
            values[i] = original

    gradients = Gradients(network, weights, batch_size=8)
    embedding_grads = gradients(pairs, meta, labels, masks)
    np.testing.assert_allclose(
        embedding_grads.ravel(), list(estimate_gradients(pairs.reshape(-1))), atol=1e-6
    )
    np.testing.assert_allclose(
        gradients.for_weights, list(estimate_gradients(weights)), atol=1e-6
    )


@pytest.mark.parametrize("model_type", MODEL_TYPES)
def test_model_learns_clusters_and_round_trips_through_store(
    spark, tmp_path, model_type
):
    ratings_df = make_clustered_ratings(spark)
    params = RunParams(model_type, embedding_size=16, batch_size=8, epochs=8)
    model = EmbeddingTrainer(params, SCALER).fit(ratings_df)
    scored_df = model.transform(ratings_df)
    holdout_pdf = scored_df.filter("role = 'holdout'").toPandas()
    assert compute_roc_auc(holdout_pdf.label, holdout_pdf.score) > 0.95

    metrics_df = compute_loss_and_accuracy(
        scored_df.filter("role <> 'holdout'"), ["role"]
    )
    expected_rows = collect_sorted_rows(
        metrics_df.select("role", "n_scored", "loss", "accuracy")
    )
    for actual, expected in zip(
        collect_sorted_rows(model.history.filter("epoch = 8")),
        expected_rows,
        strict=True,
    ):
        assert actual[1:] == pytest.approx(expected, abs=1e-3)

    store = RunStore(spark, str(tmp_path))
    trial = Trial(1, params)
    store.save(trial, model.artifacts())
    assert_same_rows(
        EmbeddingModel.restore(store, trial).transform(ratings_df), scored_df
    )


def test_model_learns_clusters_with_many_small_blocks(spark):
    ratings_df = make_clustered_ratings(spark)
    params = RunParams("hybrid", embedding_size=16, batch_size=8, epochs=14)
    model = EmbeddingTrainer(params, SCALER, max_block_rows=2000).fit(ratings_df)
    holdout_pdf = model.transform(ratings_df.filter("role = 'holdout'")).toPandas()
    assert compute_roc_auc(holdout_pdf.label, holdout_pdf.score) > 0.95


@pytest.mark.parametrize("model_type", MODEL_TYPES)
@pytest.mark.parametrize(
    "n_users", [500, *[pytest.param(n, marks=SLOW) for n in (2000, 8000)]]
)
def test_holdout_auc_is_stable_across_block_counts(spark, n_users, model_type):
    # The default (None) splits these datasets into 8 or 16 blocks.
    aucs = compute_holdout_aucs(spark, n_users, model_type, block_counts=(1, None, 32))
    assert min(aucs) > 0.95 and max(aucs) - min(aucs) < 0.02


def test_training_converges_with_a_thousand_steps_per_block(spark):
    assert compute_holdout_aucs(spark, 2000, "hybrid", block_counts=[None])[0] > 0.98


@pytest.mark.parametrize("n_steps", [0, 0.3, 128, 129, 1470.5, 62_500])
def test_merge_intervals_cover_each_epoch_within_step_limits(n_steps):
    completed_steps = 0
    for epoch in range(1, 6):
        intervals = MergeSchedule().legs(epoch, n_steps)
        assert [0, *[interval.end for interval in intervals]] == [
            *[interval.start for interval in intervals],
            1,
        ]
        for length in (
            (interval.end - interval.start) * n_steps for interval in intervals
        ):
            assert length <= min(4096, max(128, completed_steps / 2)) + 1e-6
            completed_steps += length
    assert len(intervals) == max(1, math.ceil(n_steps / 4096))


def test_block_count_grows_before_row_limit_is_reached():
    counts = [
        count_blocks(n_rows, 500_000)
        for n_rows in (0, 20_000, 600_000, 4_000_000, 10**9)
    ]
    assert counts == [1, 2, 8, 24, 2000]


def test_each_row_is_trained_on_once_across_merge_intervals(spark):
    """Every row has unique IDs, so merge frequency cannot affect the embeddings."""
    ratings_df = spark.range(240).selectExpr(
        "id AS user_id", "id AS item_id", "int(id % 2) AS label"
    )
    params = RunParams("dot", embedding_size=4, batch_size=8, epochs=1)
    models = [
        EmbeddingTrainer(params, n_blocks=3, schedule=MergeSchedule(steps, 0)).fit(
            ratings_df
        )
        for steps in (1, 1000)
    ]
    vectors = [
        [vec for _, vec in collect_sorted_rows(model.factors["user"])]
        for model in models
    ]
    np.testing.assert_allclose(*vectors, atol=1e-8)


def test_empty_blocks_do_not_drop_weights(spark):
    ratings_df = make_clustered_ratings(spark, n_users=2, n_items=8)
    model = EmbeddingTrainer(replace(SMALL_RUN_PARAMS, epochs=2), n_blocks=20).fit(
        ratings_df
    )
    assert model.transform(ratings_df).toPandas().score.between(0, 1).all()


def test_weight_overflow_raises_divergence_error(spark):
    ratings_df = make_clustered_ratings(spark, 20, 20)
    params = replace(SMALL_RUN_PARAMS, epochs=1)
    model = EmbeddingTrainer(params).fit(ratings_df)
    model.layers = [(1e30 * kernel, bias) for kernel, bias in model.layers]
    with pytest.raises(TrainingDivergedError, match="epoch 1"):
        EmbeddingTrainer(params, start_from=model).fit(ratings_df)


def test_fit_keeps_only_final_checkpoint_and_full_history(spark, tmp_path):
    model = EmbeddingTrainer(SMALL_RUN_PARAMS, state_folder=str(tmp_path)).fit(
        make_clustered_ratings(spark)
    )
    assert [path.name for path in tmp_path.glob("*/*.parquet")] == ["epoch-3.parquet"]
    assert [row[0] for row in collect_sorted_rows(model.history)] == [1, 1, 2, 2, 3, 3]


def test_resume_skips_completed_epochs_and_matches_uninterrupted_fit(spark, tmp_path):
    ratings_df = make_clustered_ratings(spark)
    for epochs in (1, 2):
        EmbeddingTrainer(
            replace(SMALL_RUN_PARAMS, epochs=epochs), state_folder=str(tmp_path)
        ).fit(ratings_df)
    # Simulate a job interrupted while writing the epoch 2 checkpoint.
    next(tmp_path.glob("*/epoch-2.parquet/_SUCCESS")).unlink()
    first_epoch_files = sorted(tmp_path.glob("*/epoch-1.parquet/*"))
    resumed = EmbeddingTrainer(SMALL_RUN_PARAMS, state_folder=str(tmp_path)).fit(
        ratings_df
    )
    assert (
        first_epoch_files
        and sorted(tmp_path.glob("*/epoch-1.parquet/*")) == first_epoch_files
    )

    uninterrupted = EmbeddingTrainer(SMALL_RUN_PARAMS).fit(ratings_df.repartition(3))
    assert collect_sorted_rows(resumed.history) == collect_sorted_rows(
        uninterrupted.history
    )
    assert collect_sorted_rows(resumed.factors["item"]) == collect_sorted_rows(
        uninterrupted.factors["item"]
    )


def test_checkpoint_is_not_reused_for_different_data(spark, tmp_path):
    ratings_df = make_clustered_ratings(spark)
    trainer = EmbeddingTrainer(
        replace(SMALL_RUN_PARAMS, epochs=1), state_folder=str(tmp_path)
    )
    flipped_df = ratings_df.withColumn("label", 1 - col("label"))
    first, second = (
        collect_sorted_rows(trainer.fit(df).factors["user"])
        for df in (ratings_df, flipped_df)
    )
    assert first != second


def test_only_training_split_affects_weights(spark):
    ratings_df = make_clustered_ratings(spark)
    trainer = EmbeddingTrainer(replace(SMALL_RUN_PARAMS, epochs=1))
    flipped_df = ratings_df.withColumn(
        "label", expr("if(role = 'fit', label, 1 - label)")
    )
    first, second = (
        collect_sorted_rows(trainer.fit(df).factors["user"])
        for df in (ratings_df, flipped_df)
    )
    assert first == second


def test_two_stage_merge_matches_single_stage_merge(spark):
    ratings_df = make_clustered_ratings(spark)
    trainer = EmbeddingTrainer(replace(SMALL_RUN_PARAMS, epochs=1), max_block_rows=600)
    single_stage = trainer.fit(ratings_df)
    spark.conf.set(BLOCK_ROWS_SETTING, "24")
    two_stage = trainer.fit(ratings_df)
    vectors = [
        [vec for _, vec in collect_sorted_rows(model.factors["item"])]
        for model in (single_stage, two_stage)
    ]
    np.testing.assert_allclose(*vectors, atol=1e-6)
    np.testing.assert_allclose(
        single_stage.layers[0][0], two_stage.layers[0][0], atol=1e-6
    )


def make_cold_start_rows(spark, data_dir, model_type):
    store = RunStore(spark, data_dir)
    ratings_df = read_table(spark, data_dir, "ratings")
    model = EmbeddingModel.restore(store, store.best(model_type), ratings_df)
    cold_start_model = model.with_factors("user", model.factors["user"].limit(0))
    return cold_start_model, model.with_counts(label_ratings(ratings_df), ratings_df)


@pytest.mark.parametrize("model_type", MODEL_TYPES)
def test_batched_training_passes_match_individual_passes(model_type):
    network = Network(model_type, 6, n_meta=int(model_type == "hybrid"))

    def make_random_pass(n_rows):
        rng = np.random.default_rng(n_rows)
        fields = [
            ("slots", "i4", (2,)),
            ("meta", "f4", (network.n_meta,)),
            ("label", "?"),
        ]
        rows = np.zeros(n_rows, fields)
        dense = np.zeros((3, network.n_weights), "f4")
        rows["slots"] = rng.integers([0, 9], [9, 20], (n_rows, 2))
        rows["meta"], rows["label"] = (
            rng.random(rows["meta"].shape),
            rng.random(n_rows) < 0.5,
        )
        dense[0], vectors = network.initial_weights(rng), rng.normal(
            0, 0.1, (20, 6)
        ).astype("f4")
        return TrainingPass(rows, vectors, np.ones(20), dense, n_rows % 7, rng)

    batched, individual = (
        [make_random_pass(n) for n in (500, 0, 3, 448, 731)] for _ in range(2)
    )
    train_passes(network, batched, 8, 0.004)
    for actual, expected in zip(batched, individual):
        train_passes(network, [expected], 8, 0.004)
        for name in ("vectors", "energy", "dense"):
            np.testing.assert_array_equal(
                getattr(actual, name), getattr(expected, name)
            )


def test_embedding_updates_accumulate_for_repeated_ids_in_batch():
    rows = np.zeros(3, [("slots", "i4", (2,)), ("meta", "f4", (0,)), ("label", "?")])
    rows["slots"], vectors = [0, 1], np.float32([[0], [1]])
    training_pass = TrainingPass(
        rows, vectors, np.ones(2), np.zeros((3, 0), "f4"), 0, np.random.default_rng(0)
    )
    train_passes(Network("dot", 1), [training_pass], 3, 0.004)
    assert vectors.ravel() == pytest.approx(
        [-3 * 0.5 * VECTOR_RATE / math.sqrt(1.75), 1]
    )

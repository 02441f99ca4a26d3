"""Test top-N recommendations and nearest neighbours against brute-force NumPy scoring."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.config import RunParams
from tastemill.jobs import recommendations, runs
from tastemill.jobs.ingest_sql import INGEST_RATINGS
from tastemill.models.model import EmbeddingModel
from tastemill.models.network import Network
from tastemill.operators.nearest import select_top_k_per_row
from tastemill.sources.runs import RunStore
from tastemill.sources.tables import read_table, create_small_df
from tests.helpers import (
    compute_roc_auc,
    force_blocked_execution,
    compute_quantile_level,
    compute_raw_scores,
    query,
    read_pandas,
    collect_sorted_rows,
    table,
    load_embeddings,
)

USER_EMBEDDINGS = [(10, [1, 0]), (20, [0, 1]), (30, [1, 1])]
ITEM_EMBEDDINGS = [(1, [1, 0]), (2, [3, 4]), (3, [-1, 0]), (4, [0, 1]), (5, [0.5, 0.5])]


def make_dot_model(spark, user_embeddings, item_embeddings):
    factors = {
        entity: create_small_df(spark, f"{entity}_id bigint, vec array<float>", rows)
        for entity, rows in {"user": user_embeddings, "item": item_embeddings}.items()
    }
    return EmbeddingModel(Network("dot", len(user_embeddings[0][1])), factors)


def compute_score_matrix(data_dir, run_id):
    """Return user IDs, item IDs and the run's score matrix, with seen pairs set to -inf."""
    (user_ids, user_vectors), (item_ids, item_vectors) = (
        load_embeddings(data_dir, entity, run_id) for entity in ("user", "item")
    )
    ratings = read_pandas(data_dir, "ratings")
    layers = read_pandas(data_dir, "dense_layers").sort_values("layer_no")
    layers = layers[layers.run_id == run_id]
    layers = [
        (np.stack(layer.kernel).astype(float), layer.bias)
        for layer in layers.itertuples()
    ]
    counts = ratings.groupby("user_id").rating.count()
    levels = np.linspace(0, 1, min(1000, len(ratings)))
    quantiles = np.quantile(ratings.user_id.map(counts), levels).round(8)
    scores = np.empty((len(user_vectors), len(item_vectors)))
    for row, (user_id, user_vector) in enumerate(zip(user_ids, user_vectors)):
        scaled_count = np.full(
            (len(item_vectors), 1),
            compute_quantile_level(counts.get(user_id, 0), quantiles),
        )
        activations = np.hstack(
            [np.tile(user_vector, (len(item_vectors), 1)), item_vectors, scaled_count]
        )
        for layer_index, (kernel, bias) in enumerate(layers):
            activations = (
                activations.clip(min=0)
                if layer_index
                else activations[:, : len(kernel)]
            ) @ kernel + bias
        scores[row] = activations[:, 0] if layers else item_vectors @ user_vector
        scores[row, np.isin(item_ids, ratings.item_id[ratings.user_id == user_id])] = (
            -np.inf
        )
    return user_ids, item_ids, scores


def assert_exact_top_n(actual_df, user_ids, item_ids, scores):
    expected = [
        (user_id, rank, item_ids[column], pytest.approx(user_scores[column], abs=1e-12))
        for user_id, user_scores in zip(user_ids, scores)
        for rank, column in enumerate(
            np.argsort(-user_scores.round(11), kind="stable")[:10], start=1
        )
        if np.isfinite(user_scores[column])
    ]
    assert collect_sorted_rows(actual_df) == expected


def validate_and_compute_recall(actual_df, query_ids, target_ids, scores):
    """Assert that top-N lists are complete, sorted and correctly scored, then return recall."""
    results = actual_df.toDF("query", "rank", "target", "score").toPandas()
    hits = []
    results = dict(list(results.sort_values("rank").groupby("query")))
    for query_id, query_scores in zip(query_ids, scores):
        n = min(10, np.isfinite(query_scores).sum())
        if not n:
            assert query_id not in results
            continue
        top_n = results[query_id]
        assert list(top_n["rank"]) == list(range(1, n + 1)) and top_n.target.is_unique
        assert sorted(zip(-top_n.score, top_n.target)) == list(
            zip(-top_n.score, top_n.target)
        )
        exact_scores = query_scores[np.searchsorted(target_ids, top_n.target)]
        np.testing.assert_allclose(top_n.score, exact_scores, atol=1e-12)
        hits += list(exact_scores >= np.sort(query_scores)[-n] - 1e-12)
    return np.mean(hits)


def compute_cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - np.diag(np.full(len(unit_vectors), np.inf))


def test_hybrid_job_returns_exact_top_n(spark, small_dir):
    scores = compute_score_matrix(
        small_dir, RunStore(spark, small_dir).best("hybrid").run_id
    )
    assert_exact_top_n(recommendations.recommend_hybrid(spark, small_dir), *scores)


def test_best_run_job_stores_one_list_per_user(spark, small_dir, tmp_path):
    scores = compute_score_matrix(small_dir, RunStore(spark, small_dir).best().run_id)
    assert_exact_top_n(
        recommendations.recommend_best_run(spark, small_dir, str(tmp_path)), *scores
    )
    assert sorted(read_pandas(tmp_path, "recommended_lists").user_id) == list(scores[0])


@pytest.mark.parametrize(
    ("model_type", "map_kind"), [("hybrid", "tsne"), ("dot", "linear")]
)
def test_serves_run_by_name(spark, odd_dir, tmp_path, model_type, map_kind):
    trial = RunStore(spark, odd_dir).best(model_type)
    options = {"max_k": 3, "map_kind": map_kind}
    result_df = recommendations.serve_named_run(
        spark, odd_dir, str(tmp_path), trial.params, **options
    )
    assert collect_sorted_rows(result_df.select("run_id", "run_name").distinct()) == [
        (trial.run_id, trial.params.name)
    ]
    assert_exact_top_n(
        result_df.drop("run_id", "run_name"),
        *compute_score_matrix(odd_dir, trial.run_id),
    )
    (report_dir,) = tmp_path.glob(f"{trial.params.name}*")
    assert len(read_pandas(report_dir, "map_curve")) == 3 and len(
        read_pandas(report_dir, "item_map")
    )
    with pytest.raises(LookupError, match="is named dot_99_2_8_0.00_0.00"):
        recommendations.serve_named_run(
            spark, odd_dir, params=RunParams("dot", 99, 8, 2)
        )


def test_reselects_best_run_on_unseen_ratings(spark, small_dir, tmp_path):
    result = (
        runs.reselect_best_run(spark, small_dir, str(tmp_path))
        .toPandas()
        .set_index("run_id")
    )
    unseen_sql = f"FROM ({INGEST_RATINGS}) ANTI JOIN ratings USING (user_id, item_id) WHERE valid"
    unseen_ratings = query(small_dir, unseen_sql).to_pandas()
    trials = RunStore(spark, small_dir).finished()
    labels = (unseen_ratings.rating >= 3).astype(int)
    assert list(result.index) == [trial.run_id for trial in trials]
    for run_id, row in result.iterrows():
        scores = compute_raw_scores(small_dir, run_id, unseen_ratings).round(9)
        expected = (
            len(unseen_ratings),
            ((scores >= 0.5) == labels).mean(),
            compute_roc_auc(labels, scores),
        )
        assert (row.n_rows, row.accuracy, row.auc) == pytest.approx(expected)
    assert list(result.index[result.is_best]) == [result.accuracy.idxmax()]
    published_params = RunStore(spark, str(tmp_path)).read_best_params()
    assert published_params == trials[result.accuracy.argmax()].params


def test_approximate_recommendations_have_high_recall(spark, small_dir):
    scores = compute_score_matrix(
        small_dir, RunStore(spark, small_dir).best("dot").run_id
    )
    assert (
        validate_and_compute_recall(
            recommendations.approx_recommendations(spark, small_dir), *scores
        )
        >= 0.9
    )


@settings(deadline=None, database=None)
@given(
    st.integers(1, 700),
    st.integers(1, 12),
    st.sampled_from([1, 5, 10**6]),
    st.integers(-1, 4),
)
def test_selected_candidates_include_exact_top_k_per_row(
    n_columns, k, n_values, min_score
):
    scores = (
        np.random.default_rng(n_columns)
        .integers(-1, n_values, (4, n_columns))
        .astype(float)
    )
    scores[scores < 0] = -np.inf
    rows, columns, _ = select_top_k_per_row(scores, k, min_score)
    for row, row_scores in enumerate(scores):
        top_k = [
            column
            for column in np.argsort(-row_scores, kind="stable")[:k]
            if row_scores[column] >= min_score
        ]
        assert (
            set(top_k) <= set(columns[rows == row])
            and (rows == row).sum() <= 17 * k + 16
        )
    assert (scores[rows, columns] >= min_score).all()


@pytest.mark.parametrize("fits", [True, False])
def test_reranked_recommendations_have_high_recall(spark, medium_dir, odd_dir, fits):
    data_dir = medium_dir if fits else odd_dir
    if not fits:
        force_blocked_execution(spark)
    result_df = recommendations.retrieve_and_rerank(spark, data_dir)
    store = RunStore(spark, data_dir)
    assert result_df.dtypes[:2] == [("model_type", "string"), ("run_id", "bigint")]
    for model_type in ("concatenated", "deep", "hybrid"):
        run_id = store.best(model_type).run_id
        run_df = result_df.filter(f"model_type = '{model_type}' AND run_id = {run_id}")
        assert (
            validate_and_compute_recall(
                run_df.drop("model_type", "run_id"),
                *compute_score_matrix(data_dir, run_id),
            )
            >= 0.9
        )

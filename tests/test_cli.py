import json

import pytest

from tastemill.cli import build_parser
from tastemill.config import RecommenderConfig, RunParams
from tests.helpers import JOBS, read_pandas


def test_jobs_accept_job_specific_options(spark, odd_dir, tmp_path):
    config_path = tmp_path / "sets.json"
    config_path.write_text(
        json.dumps({"rating_threshold": 4.5, "test_user_ratio": 0.5})
    )
    parse_args = build_parser().parse_args
    ratings = read_pandas(odd_dir, "ratings")
    config = parse_args(
        ["prepare_datasets_by_user", odd_dir, "--datasets", str(config_path)]
    ).datasets
    result = JOBS["prepare_datasets_by_user"](
        spark, odd_dir, datasets=config
    ).toPandas()
    assert result.label.sum() == (ratings.rating >= 4.5).sum()
    assert result.user_id[result.split != "train"].nunique() == round(
        result.user_id.nunique() / 2
    )

    summary = JOBS["evaluate_best_run"](
        spark, odd_dir, max_k=2, pattern="no such film"
    ).toPandas()
    assert len(summary) == 2 + 7 and "title_similarity" not in set(
        summary.dropna().metric
    )
    assert parse_args(["score_pairs_dot", odd_dir, "--as-chance"]).as_chance is True


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"datasets": {"split_method": "random"}}, "split_method must be one of"),
        ({"datasets": {"negatives": "none"}}, "negatives must be one of"),
        ({"datasets": {"meta_columns": ["title"]}}, "meta_columns must be one of"),
        ({"datasets": {"test_user_ratio": 1}}, "test_user_ratio"),
        ({"search": {"max_evals": 0}}, "max_evals"),
        ({"search": {"space": {"epochs": [5, 2]}}}, "range of epochs is empty"),
        ({"search": {"space": {"model_types": ["wide"]}}}, "model_type must be one of"),
        ({"top_n": 2.5}, "top_n"),
    ],
)
def test_config_error_names_invalid_setting(settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        RecommenderConfig.from_dict(settings)


def test_from_logged_rejects_non_integer_embedding_size():
    logged_params = {
        "model_type": "dot",
        "embedding_size": 2.5,
        "batch_size": 8.0,
        "epochs": 2.0,
    }
    with pytest.raises(ValueError, match="embedding_size must be whole"):
        RunParams.from_logged(
            {**logged_params, "test_size": 0.1, "validation_split": 0.1}
        )

"""Tests for splitting, scaling, ID mapping and the persisted datasets built from them."""

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tastemill.jobs import datasets, ingest
from tastemill.jobs.ingest_sql import INGEST_RATINGS
from tastemill.operators.scaling import QuantileScaler, QuantileScalerModel
from tastemill.operators.splits import assign_roles, split_by_user
from tastemill.sources.tables import create_small_df
from tests.helpers import (
    SECONDS_PER_DAY,
    NAN,
    assert_counts_within_tolerance,
    compute_quantile_level,
    query,
    read_pandas,
    collect_sorted_rows,
)


def test_user_split_has_disjoint_train_and_holdout_users(spark, small_dir):
    result = datasets.user_split(spark, small_dir).toPandas()
    assert len(result) == len(read_pandas(small_dir, "ratings"))
    train = result[result.split == "train"]
    holdout = result[result.split != "train"]
    assert holdout.user_id.nunique() == round(0.2 * result.user_id.nunique())
    assert not holdout.user_id.isin(train.user_id).any()
    assert ((holdout.split == "test") == holdout.item_id.isin(train.item_id)).all()


def test_user_split_rounds_user_count_half_to_even(spark):
    df = spark.range(5).selectExpr("id AS user_id", "1L AS item_id")
    assert split_by_user(df, ratio=0.5).filter("split = 'test'").count() == 2


def test_holdout_split_has_exact_sizes_and_is_proportional_per_user(spark, small_dir):
    result = datasets.holdout_validation_split(spark, small_dir).toPandas()
    assert result.role.value_counts().to_dict() == {
        "fit": 2940,
        "holdout": 1800,
        "validation": 1260,
    }
    holdout = result[result.role == "holdout"]
    assert_counts_within_tolerance(
        holdout.user_id.value_counts(), 0.3 * result.user_id.value_counts()
    )


def test_assign_roles_uses_decimal_ratios_and_splits_duplicate_rows(spark):
    roles_df = assign_roles(spark.range(100).select(lit(1).alias("same")), 0.07, 0.9)
    expected = [("fit", 9), ("holdout", 7), ("validation", 84)]
    assert collect_sorted_rows(roles_df.groupBy("role").count()) == expected


def test_quantile_scaler_matches_known_values(spark):
    train_df = create_small_df(
        spark, "x double, flat int", [(x, 5) for x in (1, 2, 2, 4, 10, None, NAN)]
    )
    fitted_scaler = QuantileScaler(["x", "flat"]).fit(train_df)
    restored_scaler = QuantileScalerModel.from_table(fitted_scaler.to_table(spark))
    inputs = zip([0, 1, 2, 3, 7, 10, 11, None, NAN], [4, 5, 6] * 3)
    scaled = restored_scaler.transform(
        create_small_df(spark, "x double, flat int", inputs)
    ).collect()
    assert [row.x_scaled for row in scaled] == [
        0,
        0,
        0.375,
        0.625,
        0.875,
        1,
        1,
        None,
        None,
    ]
    assert [row.flat_scaled for row in scaled] == [0, 0, 1] * 3


@pytest.mark.parametrize("n_rows", [1, 2, 3001])
def test_quantiles_match_numpy(spark, n_rows):
    values = np.random.default_rng(0).standard_cauchy(n_rows).round(1)
    scaler = QuantileScaler(["x"]).fit(
        create_small_df(spark, "x double", values[:, None])
    )
    expected = np.quantile(values, np.linspace(0, 1, min(n_rows, 1000)))
    np.testing.assert_allclose(scaler.knots["x"], expected, atol=1e-8)


def assert_small_rank_error(values, quantiles):
    values = np.sort(values)
    levels = np.linspace(0, 1, len(quantiles))
    tolerance = 0.001 + 1 / len(values)
    assert len(quantiles) == min(1000, len(values)) and (np.diff(quantiles) >= 0).all()
    assert (
        np.searchsorted(values, quantiles, "left") / len(values) <= levels + tolerance
    ).all()
    assert (
        np.searchsorted(values, quantiles, "right") / len(values) >= levels - tolerance
    ).all()


def test_approximate_quantiles_have_small_rank_error(spark):
    df = spark.range(50_000, numPartitions=3).selectExpr("sin(id) AS x")
    scaler = QuantileScaler(["x"], relative_error=0.0002).fit(df)
    assert_small_rank_error(df.toPandas().x, scaler.knots["x"])


def test_extend_id_maps_preserves_existing_indices(spark, odd_dir, tmp_path):
    actual = collect_sorted_rows(ingest.extend_id_maps(spark, odd_dir, str(tmp_path)))
    ratings = read_pandas(odd_dir, "ratings")
    parsed_lines = query(odd_dir, INGEST_RATINGS)
    expected = []
    for entity in ("item", "user"):
        existing_ids = set(ratings[f"{entity}_id"])
        new_ids = (
            set(parsed_lines[f"{entity}_id"].drop_null().to_pylist()) - existing_ids
        )
        indexed_ids = enumerate(sorted(existing_ids) + sorted(new_ids), start=1)
        expected += sorted(
            (entity, id_, index, id_ in new_ids) for index, id_ in indexed_ids
        )
    assert actual == expected
    assert (
        collect_sorted_rows(ingest.extend_id_maps(spark, odd_dir, str(tmp_path)))
        == expected
    )


@pytest.mark.parametrize("by_time", [False, True])
def test_prepared_datasets_are_balanced_split_and_scaled(
    spark, small_dir, tmp_path, by_time
):
    job = (
        datasets.prepare_datasets_by_time
        if by_time
        else datasets.prepare_datasets_by_user
    )
    result = job(spark, small_dir, str(tmp_path)).toPandas()
    ratings = read_pandas(small_dir, "ratings")
    assert result.observed.sum() == len(ratings) and result.label.mean() == 0.5
    assert (
        result.user_id.map(ratings.groupby("user_id").rating.count())
        == result.user_count
    ).all()

    train = result[result.split == "train"]
    is_warm = result.item_id.isin(train.item_id)
    if by_time:
        is_train = result.epoch_s < result.epoch_s.max() - 180 * SECONDS_PER_DAY
        is_warm &= result.user_id.isin(train.user_id)
    else:
        is_train = result.user_id.isin(train.user_id)
        assert result.user_id[~is_train].nunique() == round(
            0.2 * result.user_id.nunique()
        )
    conditions = [result.epoch_s.isna() & by_time, is_train, is_warm]
    assert (
        result.split == np.select(conditions, ["undated", "train", "test"], "cold")
    ).all()

    quantiles = np.quantile(train.user_count, np.linspace(0, 1, 1000)).round(8)
    for count, scaled in set(zip(result.user_count, result.scaled)):
        assert scaled == pytest.approx(compute_quantile_level(count, quantiles))
    assert (
        len(read_pandas(tmp_path / "datasets", "test"))
        == (result.split == "test").sum()
    )
    assert len(read_pandas(tmp_path / "datasets", "balanced")) == len(result)

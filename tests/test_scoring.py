"""Tests for scoring when the user embeddings do not fit in a single task."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tastemill.models.model import EmbeddingModel
from tastemill.models.network import Network
from tastemill.operators.blocks import BLOCK_ROWS_SETTING
from tastemill.operators.scaling import QuantileScalerModel
from tastemill.sources.tables import create_small_df
from tests.helpers import get_physical_plan


def make_random_model(spark, model_type):
    """Build a random model with one duplicate ID and one null ID in each embedding table."""
    rng = np.random.default_rng(0)
    is_hybrid = model_type == "hybrid"
    network = Network(model_type, 3, int(is_hybrid))
    factors = {}
    for entity, n in {"user": 200, "item": 20}.items():
        rows = [(id_, rng.normal(size=3).tolist()) for id_ in [*range(n), 5, None]]
        factors[entity] = create_small_df(
            spark, f"{entity}_id bigint, vec array<float>", rows
        )
    layers = network.layers(rng.normal(size=network.n_weights))
    scaler = QuantileScalerModel({"user_count": [0, 50]}) if is_hybrid else None
    return EmbeddingModel(network, factors, layers, scaler)


def make_skewed_pairs(spark):
    """Build user-item pairs where one user has half the rows and some IDs are unknown or null."""
    return spark.range(6000).selectExpr(
        "id",
        "int(if(id % 2 = 0, 7, nullif(id % 211, 9))) AS user_id",
        "nullif(id % 23, 3) AS item_id",
        "id % 37 AS user_count",
        "timestamp_seconds(id) AS ts",
        "if(id % 5 = 0, NULL, array(string(id))) AS notes",
    )


def force_item_only_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    spark.conf.set(BLOCK_ROWS_SETTING, "50")


@pytest.mark.parametrize("model_type", ["dot", "concatenated", "hybrid"])
def test_join_free_scoring_matches_join_based_scoring(spark, model_type):
    model = make_random_model(spark, model_type)
    pairs_df = make_skewed_pairs(spark)
    expected = model.raw_scores(pairs_df).orderBy("id", "score").collect()
    force_item_only_broadcast(spark)
    scored_df = model.raw_scores(pairs_df)
    assert "Join" not in get_physical_plan(scored_df)
    actual = scored_df.orderBy("id", "score").collect()
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected], rel=1e-9
    )
    assert model.raw_scores(pairs_df.filter("id < 0")).isEmpty()


def test_skewed_user_is_scored_across_multiple_partitions(spark):
    force_item_only_broadcast(spark)
    scored_df = make_random_model(spark, "dot").raw_scores(make_skewed_pairs(spark))
    partitions = scored_df.select(
        "user_id", spark_partition_id().alias("task")
    ).toPandas()
    assert (
        partitions[partitions.user_id == 7].task.value_counts(normalize=True).max()
        < 0.5
    )

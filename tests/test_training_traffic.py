"""Test how much shuffle data training and scoring write."""

import uuid
from contextlib import contextmanager

from tastemill.config import RunParams
from tastemill.models.model import EmbeddingModel
from tastemill.models.network import Network
from tastemill.models.schedule import MergeSchedule
from tastemill.models.training import EmbeddingTrainer
from tastemill.operators.blocks import BLOCK_ROWS_SETTING
from tests.helpers import get_physical_plan, collect_sorted_rows


@contextmanager
def shuffled_bytes(spark):
    """Yield a list, filled on exit with per-stage shuffle write bytes for this thread's jobs."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stage_bytes = []
    sc.addJobTag(tag)
    try:
        yield stage_bytes
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty(120_000)
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage_bytes.append(
                jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
            )


def test_additional_merges_do_not_shuffle_block_local_embeddings(spark):
    ratings_df = spark.range(8000).selectExpr(
        "id AS user_id", "id % 5 AS item_id", "int(id % 2) label"
    )
    params = RunParams("dot", embedding_size=64, batch_size=100, epochs=1)
    totals = []
    for steps in (40, 10):
        with shuffled_bytes(spark) as stage_bytes:
            EmbeddingTrainer(params, n_blocks=2, schedule=MergeSchedule(steps, 0)).fit(
                ratings_df
            )
        totals.append(sum(stage_bytes))
    user_embedding_bytes = 8000 * 64 * 4
    assert 0 < totals[1] - totals[0] < user_embedding_bytes / 10


def test_scoring_avoids_shuffle_by_item_for_small_catalogue(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    spark.conf.set(BLOCK_ROWS_SETTING, "50")
    factors = {
        entity: spark.range(n).selectExpr(
            f"id AS {entity}_id", "array(float(id), 1F) AS vec"
        )
        for entity, n in {"user": 200, "item": 20}.items()
    }
    pairs_df = spark.range(400).selectExpr("id % 200 AS user_id", "id % 21 AS item_id")
    scored_df = EmbeddingModel(Network("dot", 2), factors).raw_scores(pairs_df)
    assert "hashpartitioning(item_id" not in get_physical_plan(scored_df)
    expected = [
        (u, i, i < 20, (u * i + 1.0) * (i < 20))
        for u, i in collect_sorted_rows(pairs_df)
    ]
    assert collect_sorted_rows(scored_df) == expected


def test_block_shuffle_adds_few_bytes_per_row_beyond_random_key(spark):
    id_exprs = "id % 50 AS user_id", "pmod(xxhash64(id, 1), 200) AS item_id"
    ratings_df = spark.range(100_000).selectExpr(
        *id_exprs, "int(id % 2) AS label", "xxhash64(id) AS draw"
    )
    with shuffled_bytes(spark) as stage_bytes:
        EmbeddingTrainer(
            RunParams("dot", 2, batch_size=1000, epochs=1), n_blocks=2
        ).fit(ratings_df)
    assert 8 * 100_000 < max(stage_bytes) < 13 * 100_000

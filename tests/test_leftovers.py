"""Test that long-running jobs keep their results and clean up intermediate data."""

from tastemill.config import RunParams
from tastemill.models.training import EmbeddingTrainer
from tastemill.operators.sampling import with_draw_keys
from tastemill.operators.splits import assign_roles
from tastemill.sources.storage import checkpoint, exists, short_lived_scratch
from tests.helpers import collect_sorted_rows


def set_checkpoint_dir(spark, checkpoint_dir):
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set("spark.checkpoint.dir", str(checkpoint_dir))


def list_scratch_tables(checkpoint_dir):
    assert (checkpoint_dir / "tastemill").exists()
    return list(checkpoint_dir.glob("tastemill/*/scratch-*"))


def test_fit_cleans_up_scratch_tables(spark, tmp_path):
    set_checkpoint_dir(spark, tmp_path)
    df = spark.range(60).selectExpr(
        "id % 6 AS user_id", "id % 7 AS item_id", "int(id % 2) label"
    )
    model = EmbeddingTrainer(RunParams("dot", 4, batch_size=8, epochs=1)).fit(df)
    assert not list_scratch_tables(tmp_path)
    assert model.transform(df).toPandas().score.between(0, 1).all()


def test_checkpoint_is_deleted_on_scratch_context_exit(spark):
    with short_lived_scratch():
        plan = checkpoint(spark.range(5))._jdf.queryExecution().analyzed()
        path = plan.rdd().getCheckpointFile().get()
        assert exists(spark, path)
    assert not exists(spark, path)


def test_assign_roles_stages_rows_without_random_keys(spark, tmp_path):
    set_checkpoint_dir(spark, tmp_path)
    df = spark.range(20_000).selectExpr(
        "id % 100 AS user_id", "nullif(id % 73, 0) AS item_id"
    )
    roles_df = assign_roles(df, 0.2, 0.3, seed=5)
    (table_dir,) = list_scratch_tables(tmp_path)
    assert sum(path.stat().st_size for path in table_dir.iterdir()) < 4 * 20_000
    expected_df = with_draw_keys(df, 5, "roles").select("draw", *df.columns)
    assert collect_sorted_rows(
        roles_df.select(expected_df.columns)
    ) == collect_sorted_rows(expected_df)

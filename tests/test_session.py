from functools import partial
from threading import Barrier
from types import SimpleNamespace

import pytest

from tastemill.session import run_concurrently
from tastemill.sources.storage import get_shared_folder


def test_concurrent_actions_inherit_but_do_not_share_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def action(name):
        sc.setLocalProperty("own", name)
        barrier.wait()
        return sc.getLocalProperty("inherited"), sc.getLocalProperty("own")

    sc.setLocalProperty("inherited", "yes")
    actual = run_concurrently(spark, partial(action, "a"), partial(action, "b"))
    assert actual == [("yes", "a"), ("yes", "b")]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))

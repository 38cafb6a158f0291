"""Session defaults: shuffle width and the shared folder for intermediate tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from abatekit.plans.inputs import materialize
from abatekit.session import work_dir


def stand_in(master: str, settings: dict):
    """A made-up session object with just the settings that the folder choice reads."""
    conf = SimpleNamespace(get=lambda key, default=None: settings.get(key, default))
    context = SimpleNamespace(master=master, getConf=lambda: conf, getCheckpointDir=lambda: None,
                              setCheckpointDir=lambda path: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_dir(stand_in("spark://host:7077", {}))


def test_cluster_uses_its_shared_folder():
    session = stand_in("yarn", {"spark.checkpoint.dir": "hdfs:///shared/checkpoints/"})
    assert work_dir(session) == "hdfs:///shared/checkpoints"


def test_local_session_gets_a_folder():
    assert work_dir(stand_in("local[2]", {}))


def test_packed_tables_are_not_taken_for_small_ones(spark):
    stored = materialize(spark.range(200_000).selectExpr("id", "repeat('same ', 50) AS text"))
    plan = spark.range(10**9).join(stored, "id")._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" not in plan

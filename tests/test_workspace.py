"""Intermediate results are written to the shared directory and deleted when their scope exits."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from timepoint import workspace


def get_storage_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def session_without_setting(master: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={})


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_dir = get_storage_dir(workspace.materialize(spark.range(3)))
    with workspace.scratch_scope():
        (materialized,) = workspace.run_concurrently(
            spark, lambda: workspace.materialize(spark.range(3))
        )
        scoped_dir = get_storage_dir(materialized)
        assert (
            scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and materialized.count() == 3
        )
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_materialize_and_release_deletes_previous_result_but_keeps_source(
    spark, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    source = spark.read.parquet(str(tmp_path / "input"))
    first_result = workspace.materialize_and_release(source, source.distinct())
    first_dir = get_storage_dir(first_result)
    assert (
        workspace.materialize_and_release(first_result, first_result.distinct()).count()
        == source.count()
        == 3
    )
    assert not first_dir.exists()
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(session_without_setting("yarn"))


def test_local_session_reuses_one_temp_dir():
    session = session_without_setting("local[2]")
    assert Path(urlparse(workspace.get_shared_dir(session)).path).is_dir()
    assert workspace.get_shared_dir(session) == workspace.get_shared_dir(session)

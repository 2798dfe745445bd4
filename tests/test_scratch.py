"""Tests for materializing intermediate results in the session's shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from starsift.sources.scratch import (
    CHECKPOINT_DIR,
    IterationCheckpoint,
    materialize,
    materialized,
    new_scratch_path,
)


def make_fake_session(master: str, conf: dict):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_materialize_writes_under_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get(CHECKPOINT_DIR) in path for path in materialized_df.inputFiles()
    )


def test_materialized_deletes_files_on_exit(spark):
    with materialized(spark, spark.range(3)) as materialized_df:
        data_file = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
        assert data_file.exists()
    assert not data_file.parent.exists()


def test_iteration_checkpoint_keeps_only_latest_iteration(spark):
    checkpoint = IterationCheckpoint()
    first_df = checkpoint.store(spark.range(3))
    data_file = Path(first_df.inputFiles()[0].removeprefix("file:"))
    assert checkpoint.store(first_df.union(first_df)).count() == 6
    assert not data_file.parent.exists()


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_scratch_path(make_fake_session("yarn", {}), "rows")
    configured_session = make_fake_session("yarn", {CHECKPOINT_DIR: "hdfs:///shared/"})
    assert new_scratch_path(configured_session, "rows").startswith(
        "hdfs:///shared/starsift/rows-"
    )


def test_local_mode_generates_unique_paths_without_checkpoint_dir():
    local_session = make_fake_session("local[2]", {})
    assert new_scratch_path(local_session, "rows") != new_scratch_path(
        local_session, "rows"
    )

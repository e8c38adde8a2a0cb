"""Tests for the storage location and cleanup of intermediate results."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from zipfile import ZipFile

import pytest
from pyspark import SparkFiles

from lakemill.concurrency import run_concurrently
from lakemill.workspace import (
    materialize,
    scratch_scope,
    get_shared_folder,
    distribute_library,
)


def make_mock_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(make_mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session(master, None))


def test_local_mode_reuses_temp_dir_without_setting_checkpoint_dir():
    session = make_mock_session("local[2]", None)
    assert get_shared_folder(session) == get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_distributes_library_to_executors(spark):
    distribute_library(spark)
    archive = next(
        name for name in spark.sparkContext.listFiles if name.endswith(".zip")
    )
    assert (
        "lakemill/reports/machines.py"
        in ZipFile(SparkFiles.get(Path(archive).name)).namelist()
    )


def test_result_materialized_in_outer_context_survives_scope_cleanup(spark):
    with scratch_scope() as outer_context:
        outer_df = outer_context.run(materialize, materialize(spark.range(3)))
    assert outer_df.count() == 3


def test_scratch_scope_deletes_only_results_materialized_in_scope(spark):
    shared_folder = Path(get_shared_folder(spark))
    outer_df = materialize(spark.range(3))
    initial_paths = set(shared_folder.iterdir())
    with scratch_scope():
        run_concurrently(
            spark, lambda: materialize(outer_df), lambda: materialize(outer_df)
        )
        assert len(set(shared_folder.iterdir()) - initial_paths) == 2

    assert set(shared_folder.iterdir()) == initial_paths
    assert outer_df.count() == 3

"""Test checkpoint and staging locations, and concurrent execution of actions."""

from unittest.mock import Mock

import pytest

from leadloom import runtime
from leadloom.sources.files import Location
from tests.helpers import settings


def make_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///scratch")
    assert runtime.new_workspace(spark, "trial").startswith(
        "hdfs:///scratch/leadloom/trial-"
    )
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(make_session(master))


def test_temporary_staging_removes_only_its_own_tables(spark):
    def create_staged_file():
        return Location(spark, runtime.stage(spark.range(1)).inputFiles()[0])

    existing_file = create_staged_file()
    with runtime.temporary_staging():
        temp_files = runtime.run_concurrently(
            spark, create_staged_file, create_staged_file
        )
    assert existing_file.exists() and not any(file.exists() for file in temp_files)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


@pytest.mark.parametrize(
    "limit, fits",
    [("-1", False), ("7999b", False), ("8000", True), ("8k", True), ("1MB", True)],
)
def test_broadcast_threshold_is_read_from_session(spark, limit, fits):
    with settings(spark, autoBroadcastJoinThreshold=limit):
        assert runtime.is_broadcastable(spark.range(1000)) == fits

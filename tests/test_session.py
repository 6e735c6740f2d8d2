"""Tests for shared temporary directories and DataFrame caching."""

from unittest.mock import Mock

import pytest

from barmill.session import cached, new_temp_path, shared_folder


def make_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_temp_paths_are_unique_and_under_configured_dir():
    spark = make_session("yarn", "hdfs:///shared/")
    first = new_temp_path(spark, "trial")
    second = new_temp_path(spark, "trial")
    assert first != second and first.startswith("hdfs:///shared/barmill/trial-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session(master))


def test_local_session_sets_its_own_checkpoint_dir():
    spark = make_session("local[2]")
    folder = shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_only_outermost_cached_block_unpersists(spark):
    df = spark.range(3)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory

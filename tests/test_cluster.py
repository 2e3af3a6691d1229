from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tripdock.cluster import new_scratch_path, get_shared_dir, compute_task_count


def make_fake_session(master, **conf):
    context = Mock(master=master, defaultParallelism=100)
    context.getCheckpointDir.return_value = None
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path
    assert spark.conf.get("spark.checkpoint.dir") in first_path


def test_uses_checkpoint_dir_configured_after_session_start():
    spark = make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
    get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn"))


@pytest.mark.parametrize(
    ("work", "tasks"), [(0, 1), (55, 5), (5_000, 100), (1_000_000, 1_000)]
)
def test_task_count_reaches_default_parallelism_then_scales_with_workload(work, tasks):
    assert (
        compute_task_count(make_fake_session("yarn"), work, least=10, most=1_000)
        == tasks
    )

import pytest

from tests.helpers import SPECIAL_CHAR_FILE_NAMES, write_test_file, collect_sorted_rows
from tripdock import InputNotFound
from tripdock.sources.listing import LISTING_BUDGET_PER_TASK, list_files


@pytest.mark.parametrize("effort", [LISTING_BUDGET_PER_TASK, 250, 1])
def test_lists_each_file_once_regardless_of_task_budget(spark, landing, effort):
    folders = ["", "a/", "a/b/c/", "_hidden/", "dépôt [1]/", "k=v/"]
    paths = sorted(
        folder + name for folder in folders for name in SPECIAL_CHAR_FILE_NAMES
    )
    for path in paths:
        write_test_file(landing / path, "")
    (landing / "empty").mkdir()
    files_df = list_files(spark, f"{landing}/", effort=effort)
    assert collect_sorted_rows(files_df) == [
        (f"file://{landing}/{path}", path) for path in paths
    ]


def test_listing_many_small_folders_uses_few_partitions(spark, landing):
    for i in range(4_000):
        write_test_file(landing / str(i) / "part", "")
    files_df = list_files(spark, str(landing))
    assert files_df.count() == files_df.distinct().count() == 4_000
    assert files_df.rdd.getNumPartitions() <= 1 + max(
        8, spark.sparkContext.defaultParallelism
    )


def test_path_filter_prunes_excluded_folders(spark, landing):
    for path in ("keep/x", "keep/y", "skip/x"):
        write_test_file(landing / path, "")
    files_df = list_files(
        spark, str(landing), lambda path, _: path not in ("skip", "keep/y")
    )
    assert collect_sorted_rows(files_df, "path") == [("keep/x",)]


def test_missing_root_raises_instead_of_returning_empty_listing(spark, landing):
    assert list_files(spark, str(landing)).isEmpty()
    with pytest.raises(InputNotFound):
        list_files(spark, str(landing / "absent"))

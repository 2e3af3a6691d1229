from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_executed_plan, collect_sorted_rows
from tripdock.operators.repeat import (
    repeat_across_tasks,
    repeat_evenly,
    repeat_in_place,
)


@pytest.mark.parametrize(
    "repeat", [repeat_in_place, partial(repeat_across_tasks, tasks=3), repeat_evenly]
)
def test_repeats_each_row_requested_number_of_times(spark, repeat):
    repeated_df = repeat(spark.range(1, 131).withColumn("times", F.col("id")), "times")
    assert repeated_df.columns == ["id"]
    assert collect_sorted_rows(repeated_df.groupBy("id").count()) == [
        (n, n) for n in range(1, 131)
    ]


def test_copies_of_one_row_are_balanced_across_partitions(spark):
    repeated_df = repeat_across_tasks(
        spark.sql("SELECT 'hot', 1000000 AS times"), "times", tasks=8
    )
    partition_sizes = [
        row["count"]
        for row in repeated_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) <= 130_000


def test_repeat_evenly_shuffles_only_large_outputs_and_scales_partition_count(spark):
    assert "Exchange" not in get_executed_plan(
        repeat_evenly(spark.sql("SELECT 1, 2 AS times"), "times")
    )
    large_df = repeat_evenly(spark.sql("SELECT 1, 4000000000 AS times"), "times")
    assert "RoundRobinPartitioning(1000)" in get_executed_plan(large_df)

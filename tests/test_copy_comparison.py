"""Tests that comparing two large inputs keeps per-task memory and data skew bounded."""

from tests.helpers import finished_tasks, get_max_task_input_rows, collect_sorted_rows
from tripdock.audits.copies import compare_row_counts


def get_peak_aggregation_bytes(tasks):
    """Return the highest peak execution memory of any task, in bytes."""
    return max(task["Task Metrics"]["Peak Execution Memory"] for task in tasks)


def test_task_memory_stays_bounded_as_input_grows(spark, tmp_path):
    peak_bytes = []
    for row_count in (400_000, 4_000_000):
        df = spark.range(row_count, numPartitions=1)
        with finished_tasks(spark, tmp_path / str(row_count)) as tasks:
            grouped = compare_row_counts(df, df).groupBy(
                "landed_copies", "stored_copies"
            )
            assert collect_sorted_rows(grouped.count()) == [(1, 1, row_count)]
        peak_bytes.append(get_peak_aggregation_bytes(tasks))
    assert peak_bytes[1] - peak_bytes[0] < 100 << 20


def test_heavily_duplicated_row_does_not_cause_task_skew(spark, tmp_path):
    landed_df = spark.range(200_000).selectExpr("IF(id < 2, id, NULL) AS n")
    stored_df = spark.range(1, 100_000).selectExpr("IF(id < 3, id, NULL) AS n")
    with finished_tasks(spark, tmp_path / "events") as tasks:
        counts = collect_sorted_rows(compare_row_counts(landed_df, stored_df))
    assert counts == [(None, 199_998, 99_997), (0, 1, 0), (1, 1, 1), (2, 0, 1)]
    assert 0 < get_max_task_input_rows(tasks, "records read") < 1_000

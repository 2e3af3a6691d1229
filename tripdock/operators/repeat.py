"""Row replication, used to store a file k times when it receives k notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdock.cluster import checkpoint_with_metrics, compute_task_count
from tripdock.functions.values import total

# Above this repeat count, it is worth distributing a row's copies across tasks.
IN_PLACE_LIMIT = 16
ROWS_PER_TASK = 4_000_000


def repeat_in_place(df: DataFrame, times: str) -> DataFrame:
    """Repeat each row by its positive ``times`` column, then drop that column. Does not shuffle."""
    return df.withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))).drop(
        times
    )


def repeat_across_tasks(df: DataFrame, times: str, tasks: int) -> DataFrame:
    """Like :func:`repeat_in_place`, for repeat counts too large for a single task.

    A row with repeat count k is split into about sqrt(k) batches, and only one row per batch is
    shuffled. Neither step builds an array longer than about sqrt(k).
    """
    count = F.col(times)
    num_batches = F.ceil(F.sqrt(count))
    batch_sizes = F.transform(
        F.sequence(F.lit(0), num_batches - 1),
        lambda i: F.call_function("div", count + i, num_batches),
    )
    return repeat_in_place(
        df.withColumn(times, F.explode(batch_sizes)).repartition(tasks), times
    )


def repeat_evenly(df: DataFrame, times: str) -> DataFrame:
    """Repeat rows, repartitioning only those with high repeat counts to avoid skew."""
    exceeds_limit = F.col(times) > IN_PLACE_LIMIT
    df, metrics = checkpoint_with_metrics(
        df, copies=total(F.when(exceeds_limit, F.col(times)))
    )
    if not metrics["copies"]:
        return repeat_in_place(df, times)
    tasks = compute_task_count(
        df.sparkSession, metrics["copies"], least=10_000, most=ROWS_PER_TASK
    )
    distributed = repeat_across_tasks(df.filter(exceeds_limit), times, tasks)
    return repeat_in_place(df.filter(~exceeds_limit), times).union(distributed)

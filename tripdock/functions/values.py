"""Expressions over raw trip values, which may be null, NaN, infinite or out of range.

Trip and event timestamps are timezone-naive, so nothing here may depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripdock.functions.schema import quoted

_TASKS_PER_GROUP = 500


def finite_or_null(value: Column) -> Column:
    """Cast ``value`` to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(number) < float("inf"), number)


def pickup_date() -> Column:
    return F.col("tpep_pickup_datetime").cast("date").alias("pickup_date")


def truncate_to_hour(ts_col: str) -> Column:
    return F.make_timestamp_ntz(
        F.year(ts_col),
        F.month(ts_col),
        F.day(ts_col),
        F.hour(ts_col),
        F.lit(0),
        F.lit(0),
    )


def micros_between(start: Column, end: Column) -> Column:
    seconds = (end - start).cast("decimal(19, 6)")
    return (seconds * 1_000_000).cast("bigint")


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit row hash consistent with ``groupBy`` equality."""
    values = [F.col(quoted(name)) for name in columns]
    # xxhash64 skips nulls, so without the flags (1, null) and (null, 1) would collide.
    return F.xxhash64(F.lit(seed), *values, *(value.isNull() for value in values))


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def task_group_salt() -> Column:
    """Return a salt for two-stage sketch merging, so no reducer receives every task's sketch."""
    return F.floor(F.spark_partition_id() / _TASKS_PER_GROUP).alias("task_group")

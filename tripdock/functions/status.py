"""Expressions over the ``status`` column assigned to a file or upload by validation or a run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripdock.errors import LOADABLE_STATUSES, LOADED, SKIPPED


def is_loadable() -> Column:
    return F.col("status").isin(*LOADABLE_STATUSES)


def is_loaded() -> Column:
    return F.col("status") == LOADED


def is_rejected() -> Column:
    return ~F.col("status").isin(*LOADABLE_STATUSES, LOADED, SKIPPED)


def run_status() -> Column:
    """Return the run status for a file: ``loaded`` or the rejection reason."""
    return F.when(is_loadable(), LOADED).otherwise(F.col("status")).alias("status")


def appended_rows() -> Column:
    """Return the appended row count: ``file_rows * runs`` for loadable files, otherwise 0."""
    row_count = F.when(is_loadable(), F.col("file_rows") * F.col("runs")).otherwise(0)
    return row_count.alias("appended_rows")

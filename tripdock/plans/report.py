"""The report returned by a multi-file load."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdock.functions.status import is_loaded, is_rejected
from tripdock.functions.values import total

logger = logging.getLogger(__name__)


def run_totals() -> list[Column]:
    """Return aggregates of loaded and failed runs, aliased to match :class:`LoadReport` fields."""
    return [
        total(F.when(is_loaded(), F.col("runs"))).alias("loaded_runs"),
        total(F.when(is_rejected(), F.col("runs"))).alias("failed_runs"),
    ]


@dataclass(frozen=True)
class LoadReport:
    """Row count, run counts and per-file outcomes of a load.

    A run is one attempt to load one file, so a file with two notifications has two runs.
    ``outcomes`` contains at least ``uri``, ``status``, ``detail`` and ``runs``. The same rows are
    persisted in one of the target's audit logs.
    """

    rows_written: int
    loaded_runs: int
    failed_runs: int
    outcomes: DataFrame

    @property
    def failures(self) -> DataFrame:
        return self.outcomes.filter(is_rejected())

    def warn_of_failures(self, table: str, log: str) -> None:
        if self.failed_runs:
            logger.warning(
                "%d runs failed; see the %s log of %s", self.failed_runs, log, table
            )

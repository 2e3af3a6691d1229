"""Create and append to target tables, independent of the table type."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripdock.cluster import create_scratch_writer, run_concurrently
from tripdock.operators.projection import align_to_schema, create_empty_df
from tripdock.sinks.ledger import LoadAttempt, LoadLedger
from tripdock.sources.patterns import escape_wildcards

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AppendableTable:
    """An existing table opened for appending.

    Rows are passed to ``insert`` if the table has a native writer. Otherwise they are staged as
    Parquet files and published by the ledger.
    """

    schema: StructType
    ledger: LoadLedger
    insert: Callable[[DataFrame], None] | None


class Target(Protocol):
    """A reference to a table that may not exist yet."""

    name: str
    options: Mapping[str, str]

    def stored_schema(self, spark: SparkSession) -> StructType | None:
        """Return the table's schema, or None if it does not exist. Has no side effects."""

    def open(self, spark: SparkSession, schema: StructType) -> AppendableTable:
        """Open the table for appending, creating it with ``schema`` if it does not exist."""

    def ledger(self, spark: SparkSession) -> LoadLedger:
        """Return the ledger holding the commit records and audit logs of the table's loads."""

    def refresh(self, spark: SparkSession) -> None:
        """Refresh the session's cached metadata so that newly appended rows are visible."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as a DataFrame."""


@dataclass(frozen=True)
class AuditLog:
    """An audit table recording the inputs of each load. Entries are published with the data."""

    name: str
    columns: str

    def read(self, spark: SparkSession, target: Target) -> DataFrame:
        """Read the entries of all loads into ``target``, with ``load_id`` and ``logged_at``."""
        ledger = target.ledger(spark)
        ledger.finish_interrupted_loads()
        schema = StructType.fromDDL(
            f"{self.columns}, load_id string, logged_at timestamp_ltz"
        )
        if folder := ledger.log_folder(self.name):
            return spark.read.schema(schema).parquet(escape_wildcards(folder))
        return create_empty_df(spark, schema)


def create_table_if_needed(
    spark: SparkSession, target: Target, schema: StructType
) -> StructType:
    """Create ``target`` with ``schema`` if it does not exist, and return its actual schema."""
    return target.open(spark, schema).schema


def is_already_loaded(spark: SparkSession, target: Target, load_id: str | None) -> bool:
    """Return whether ``load_id`` is already committed, so a job can skip reading its input."""
    if not load_id or not target.ledger(spark).confirm_load(load_id):
        return False
    target.refresh(spark)
    return True


def append_table(
    df: DataFrame,
    target: Target,
    *,
    load_id: str | None = None,
    logs: Mapping[AuditLog, DataFrame] | None = None,
    expected_rows: int | None = None,
    source: str = "the input",
) -> int:
    """Append ``df`` to ``target``, creating it if needed, and return the number of rows written.

    Columns are matched by exact name, and types may be widened but never narrowed. Rows are not
    deduplicated, but passing a ``load_id`` makes the load idempotent: a retry with the same ID
    writes nothing. Staged rows are not published if the row count differs from
    ``expected_rows``.
    """
    table = target.open(df.sparkSession, df.schema)
    aligned_df = align_to_schema(df, table.schema, source=source)

    def write(transaction: LoadTransaction) -> int:
        if table.insert:
            transaction.log(logs or {})
            row_count = transaction.insert(aligned_df)
        else:
            steps = [
                lambda: transaction.stage(0, aligned_df),
                lambda: transaction.log(logs or {}),
            ]
            row_count, _ = run_concurrently(df.sparkSession, lambda step: step(), steps)
        if expected_rows not in (None, row_count):
            message = f"{source} gave {row_count} rows, not {expected_rows}"
            if not table.insert:
                raise RuntimeError(message)
            # The rows are already inserted, so raising would cause a retry to duplicate them.
            logger.error("load %s: %s", transaction.load_id, message)
        return row_count

    return _run_load(df.sparkSession, target, table, write, load_id)


class LoadTransaction:
    """An in-progress load, invisible to readers until it is fully published."""

    def __init__(
        self, target: Target, table: AppendableTable, attempt: LoadAttempt, load_id: str
    ):
        self.load_id, self.schema = load_id, table.schema
        self._table, self._attempt = table, attempt
        self._options = {} if table.insert else target.options
        self._parts: dict[Hashable, tuple[str, int]] = {}

    def stage(self, key: Hashable, df: DataFrame) -> int:
        """Stage one part, replacing any with the same ``key``, and return its row count."""
        name = uuid.uuid4().hex
        df, observation = _observe_row_count(align_to_schema(df, self.schema))
        create_scratch_writer(df).options(**self._options).parquet(
            f"{self._attempt.folder}/{name}"
        )
        self._parts[key] = name, observation.get["rows"]
        self._attempt.parts = [name for name, _ in self._parts.values()]
        return observation.get["rows"]

    def log(self, logs: Mapping[AuditLog, DataFrame]) -> None:
        audit_columns = {
            "load_id": F.lit(self.load_id),
            "logged_at": F.current_timestamp(),
        }
        for log, entries_df in logs.items():
            create_scratch_writer(entries_df.withColumns(audit_columns)).parquet(
                f"{self._attempt.logs}/{log.name}"
            )

    def insert(self, df: DataFrame) -> int:
        """Insert ``df`` using the table's native writer, leaving no staged files to publish."""
        df, observation = _observe_row_count(df)
        self._table.insert(df)
        self._attempt.parts = []
        return observation.get["rows"]

    def close(self, spark: SparkSession) -> int:
        """Return the total row count. With a native writer, first insert all parts in one write."""
        if not self._table.insert:
            return sum(row_count for _, row_count in self._parts.values())
        folders = (f"{self._attempt.folder}/{name}" for name, _ in self._parts.values())
        return self.insert(
            spark.read.schema(self.schema).parquet(*map(escape_wildcards, folders))
        )


def append_in_parts(
    spark: SparkSession,
    target: Target,
    schema: StructType,
    stage_parts: Callable[[LoadTransaction], None],
    *,
    load_id: str | None = None,
) -> int:
    """Like :func:`append_table`, but ``stage_parts`` writes the rows one part at a time."""

    def write(transaction: LoadTransaction) -> int:
        stage_parts(transaction)
        return transaction.close(spark)

    return _run_load(spark, target, target.open(spark, schema), write, load_id)


def _run_load(
    spark: SparkSession,
    target: Target,
    table: AppendableTable,
    write: Callable[[LoadTransaction], int],
    load_id: str | None,
) -> int:
    load_id, row_count = load_id or str(uuid.uuid4()), 0
    if not table.ledger.confirm_load(load_id):
        row_count = table.ledger.run_load(
            load_id,
            lambda attempt: write(LoadTransaction(target, table, attempt, load_id)),
        )
    target.refresh(spark)
    logger.info("load %s appended %d rows to %s", load_id, row_count, target.name)
    return row_count


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation

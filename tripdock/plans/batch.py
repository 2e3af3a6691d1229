"""Load inputs by URI, either as one atomic load or as independent concurrent runs."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripdock.cluster import run_concurrently
from tripdock.errors import COMMITTED, FAILED, LOADED, LoadInterrupted, LoadRefused
from tripdock.functions.schema import TRIP_COLUMNS
from tripdock.operators.projection import PREVIEW_ROWS, align_to_schema, create_empty_df
from tripdock.plans.files import FILE_LOG, file_log_entries
from tripdock.sinks.target import (
    LoadTransaction,
    Target,
    is_already_loaded,
    append_in_parts,
    append_table,
)
from tripdock.sources.parquet import naming_input_errors, read_input
from tripdock.sources.patterns import has_wildcards

logger = logging.getLogger(__name__)


class Receipt(NamedTuple):
    """A load's row count, and whether an earlier attempt had already written the rows."""

    rows: int
    already_stored: bool


@dataclass(frozen=True)
class RunOutcome:
    """The result of loading one input, with the load id to use for an idempotent retry.

    Only ``loaded`` and ``committed`` runs modify the table, and they add all of their rows. A
    ``committed`` run still has staged files, which the next load or ``Table.read`` publishes.
    """

    uri: str
    load_id: str
    status: str
    rows_written: int = 0
    bad_columns: tuple[str, ...] = ()
    reason: str | None = None


def batch_load(
    spark: SparkSession,
    uri: str,
    target: Target,
    *,
    columns: Sequence[str] = TRIP_COLUMNS,
    preview: int = PREVIEW_ROWS,
    literal: bool = False,
    load_id: str | None = None,
) -> int:
    """Append ``columns`` of every row at ``uri`` to ``target`` and return the row count.

    ``uri`` is a file, a directory or, unless ``literal``, a glob pattern. Up to ``preview`` rows
    are printed first. A missing target is created with the input's types. The load is atomic:
    invalid input raises a :class:`~tripdock.errors.LoadRefused` that states the cause.
    If ``load_id`` has already been loaded, nothing is read or written.
    """
    options = {"columns": columns, "preview": preview, "literal": literal}
    receipt = load_inputs(spark, [uri], target, load_id, **options)
    return 0 if receipt.already_stored else receipt.rows


def load_inputs(
    spark: SparkSession,
    uris: Sequence[str],
    target: Target,
    load_id: str | None,
    *,
    columns: Sequence[str] = TRIP_COLUMNS,
    preview: int = 0,
    literal: bool = False,
) -> Receipt:
    """Like :func:`batch_load`, but load one or more inputs in a single transaction.

    Retries with the same ``load_id`` are idempotent: each input's rows are written exactly once,
    regardless of where earlier attempts crashed.
    """
    if is_already_loaded(spark, target, load_id):
        return Receipt(target.ledger(spark).rows_of(load_id), True)
    schema = target.stored_schema(spark) if any(map(has_wildcards, uris)) else None
    inputs = [
        (uri, read_input(spark, uri, columns, literal=literal, types=schema))
        for uri in uris
    ]
    for uri, source in inputs if preview else ():
        with naming_input_errors(uri):
            source.rows.show(preview, truncate=False)

    logs = {
        FILE_LOG: reduce(
            DataFrame.union, (file_log_entries(src.files) for _, src in inputs)
        )
    }
    (first_uri, (first, _, row_count)), *other_inputs = inputs
    if isinstance(first, DataFrame) and not other_inputs:
        # A single scan can be written directly to a table that has its own writer.
        with naming_input_errors(first_uri):
            checks = {"expected_rows": row_count, "source": first_uri}
            return Receipt(
                append_table(first, target, load_id=load_id, logs=logs, **checks), False
            )

    def stage_inputs(transaction: LoadTransaction) -> None:
        part_ids = count()
        for uri, source in inputs:
            align_to_schema(
                create_empty_df(spark, source.content.schema),
                transaction.schema,
                source=uri,
            )
        for uri, source in inputs:
            with naming_input_errors(uri):
                source.read_into(lambda df: transaction.stage(next(part_ids), df))
        transaction.log(logs)

    return Receipt(
        append_in_parts(spark, target, first.schema, stage_inputs, load_id=load_id),
        False,
    )


def try_load(
    spark: SparkSession,
    uri: str,
    target: Target,
    *,
    load_id: str | None = None,
    **options,
) -> RunOutcome:
    """Run :func:`batch_load` without a preview, and report a failure instead of raising it."""
    load_id = load_id or str(uuid.uuid4())
    try:
        row_count = batch_load(
            spark, uri, target, preview=0, load_id=load_id, **options
        )
        return RunOutcome(uri, load_id, LOADED, row_count)
    except LoadRefused as rejection:
        logger.warning("refused: %s", rejection)
        return RunOutcome(
            uri, load_id, rejection.status, 0, rejection.columns, str(rejection)
        )
    except Exception as error:
        logger.exception("the load of %s did not end well", uri)
        row_count = _get_committed_row_count(spark, target, load_id, error)
        status = FAILED if row_count is None else COMMITTED
        return RunOutcome(uri, load_id, status, row_count or 0, reason=str(error))


def _get_committed_row_count(
    spark: SparkSession, target: Target, load_id: str, error: Exception
) -> int | None:
    if isinstance(error, LoadInterrupted):
        return error.rows
    try:
        return target.ledger(spark).rows_of(load_id)
    except Exception:
        logger.exception("cannot tell whether load %s has a receipt", load_id)
        return None


def derive_load_ids(job_id: str | None, uris: Sequence[str]) -> list[str | None]:
    """Derive a unique load id for each run of a job, stable across job retries."""
    return [
        job_id and f"{job_id}/{position}/{uri}" for position, uri in enumerate(uris)
    ]


def load_concurrently(
    spark: SparkSession,
    uris: Sequence[str],
    target: Target,
    *,
    at_once: int = 8,
    load_id: str | None = None,
    **options,
) -> list[RunOutcome]:
    """Load each URI independently, ``at_once`` at a time, and return outcomes in input order.

    Runs are lock-free, so they can also overlap with runs from other applications. If the job is
    retried with the same ``load_id``, only previously failed runs add rows.
    """

    def run_load(uri_and_id: tuple[str, str | None]) -> RunOutcome:
        uri, run_id = uri_and_id
        return try_load(spark, uri, target, load_id=run_id, **options)

    return run_concurrently(
        spark, run_load, zip(uris, derive_load_ids(load_id, uris)), at_once
    )

"""Multi-file loads that reject invalid files individually and load the rest."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripdock.errors import MISSING_COLUMNS, TYPE_MISMATCH, UNREADABLE
from tripdock.functions.names import object_uri
from tripdock.functions.schema import TRIP_SCHEMA
from tripdock.functions.status import appended_rows, is_loaded, is_rejected, run_status
from tripdock.operators.projection import create_empty_df
from tripdock.plans.report import LoadReport, run_totals
from tripdock.sinks.target import (
    LoadTransaction,
    AuditLog,
    Target,
    is_already_loaded,
    append_in_parts,
    create_table_if_needed,
)
from tripdock.sources.events import read_json_events
from tripdock.sources.files import CheckedFiles
from tripdock.sources.footers import inspect_files
from tripdock.sources.listing import list_files
from tripdock.sources.scans import FileNotAsChecked

logger = logging.getLogger(__name__)

# ``owed_runs`` is the number of the entry's failed runs that are left for a retry.
FILE_LOG = AuditLog(
    "files",
    "uri string, status string, detail string, runs bigint, appended_rows bigint, owed_runs bigint",
)
MALFORMED_EVENT_LOG = AuditLog("malformed_events", "line string, reason string")


def file_log_entries(validated_files: DataFrame) -> DataFrame:
    runs = F.col("runs").cast("bigint")
    retry_runs = F.when(is_rejected(), runs).otherwise(0).alias("owed_runs")
    return validated_files.select(
        "uri", run_status(), "detail", runs, appended_rows(), retry_runs
    )


def entries_owing_nothing(validated_files: DataFrame) -> DataFrame:
    """Build log entries that queue no retries, for failures already logged or retried elsewhere."""
    return file_log_entries(validated_files).withColumn(
        "owed_runs", F.lit(0).cast("bigint")
    )


def load_files(
    files: DataFrame,
    target: Target,
    *,
    schema: StructType = TRIP_SCHEMA,
    load_id: str | None = None,
    **append_options,
) -> LoadReport:
    """Append the file at each ``uri`` of ``files``, ``runs`` times if that column is present.

    A missing target is created with ``schema``; an existing target keeps its own schema.
    Each file's outcome is written to the target's :data:`FILE_LOG`. Use fully qualified URIs
    (``scheme://bucket/name``) so that later jobs can match them in the log. ``append_options`` are
    forwarded to :func:`append_checked_files`.
    """
    spark = files.sparkSession
    if is_already_loaded(spark, target, load_id):
        return _get_previous_report(spark, target, load_id)
    validated = CheckedFiles.check(files, create_table_if_needed(spark, target, schema))
    return append_checked_files(validated, target, load_id=load_id, **append_options)


def _get_previous_report(
    spark: SparkSession, target: Target, load_id: str
) -> LoadReport:
    """Report the original load's outcomes from the log, since a repeated load writes nothing."""
    outcomes = FILE_LOG.read(spark, target).filter(F.col("load_id") == load_id)
    return LoadReport(0, *outcomes.agg(*run_totals()).first(), outcomes)


def append_checked_files(
    validated: CheckedFiles,
    target: Target,
    *,
    load_id: str | None = None,
    entries_of: Callable[[DataFrame], DataFrame] = file_log_entries,
    logs: Mapping[AuditLog, DataFrame] | None = None,
    approve: Callable[[CheckedFiles], None] | None = None,
) -> LoadReport:
    """Append the loadable files in ``validated`` as one load.

    ``entries_of`` converts the validation results to log entries, and any additional ``logs`` are
    committed with the load. ``approve`` receives all validation results before their files are
    read, and can abort the load by raising.
    """
    spark, run_counts = validated.files.sparkSession, {}

    def stage(txn: LoadTransaction) -> None:
        nonlocal validated
        validated, obs = (
            _stage_chunks(txn, validated, approve or (lambda _: None)),
            Observation(),
        )
        entries = entries_of(validated.files).observe(obs, *run_totals())
        txn.log({FILE_LOG: entries, **(logs or {})})
        run_counts.update(obs.get)

    rows_written = append_in_parts(
        spark, target, validated.schema, stage, load_id=load_id
    )
    if not run_counts:
        return _get_previous_report(spark, target, load_id)
    report = LoadReport(
        rows_written, **run_counts, outcomes=entries_of(validated.files)
    )
    report.warn_of_failures(target.name, FILE_LOG.name)
    return report


def _stage_chunks(
    txn: LoadTransaction,
    validated: CheckedFiles,
    approve: Callable[[CheckedFiles], None],
) -> CheckedFiles:
    """Stage every chunk and return validation results consistent with the staged rows.

    A valid footer almost always means valid rows, so the first pass relies on footers. Only failed
    chunks are fully decoded and rewritten. Each later pass rejects a file or detects that one has
    changed, so the loop terminates without dropping valid files.
    """
    pending = None
    while True:
        approve(validated)
        failures, empty_chunks = {}, set(pending or ())
        for chunk in validated.chunks_to_read(pending):
            empty_chunks.discard(chunk.number)
            try:
                chunk.read_into(lambda df: txn.stage(chunk.number, df))
            except (PySparkException, Py4JJavaError, FileNotAsChecked) as error:
                if not FileNotAsChecked.caused(error):
                    raise
                failures[chunk.number] = error
        for chunk_id in empty_chunks:
            txn.stage(
                chunk_id,
                create_empty_df(validated.files.sparkSession, validated.schema),
            )
        if not failures:
            return validated

        logger.warning("%d chunks failed; checking their files again", len(failures))
        previous = validated
        validated = validated.check_again(failures)
        if not (changed := validated.chunks_changed_since(previous)):
            # The files are valid, so one uses a codec or encoding that Spark does not support.
            logger.warning(
                "Spark cannot read some sound file; reading its chunk with Arrow"
            )
            validated = validated.bypassing_spark(failures)
            if not validated.chunks_changed_since(previous):
                raise next(iter(failures.values()))
        pending = changed | failures.keys()


def load_landing_area(
    spark: SparkSession,
    root: str,
    target: Target,
    *,
    schema: StructType = TRIP_SCHEMA,
    load_id: str | None = None,
) -> LoadReport:
    """Try to load each file under ``root`` once, regardless of bucket, folder, name or layout."""
    return load_files(list_files(spark, root), target, schema=schema, load_id=load_id)


def load_notified_files(
    events: DataFrame,
    target: Target,
    *,
    scheme: str = "gs",
    schema: StructType = TRIP_SCHEMA,
    load_id: str | None = None,
) -> LoadReport:
    """Load the object ``scheme://bucket/name`` once for every row of ``events``.

    Names are literal, never globs. With the ``file`` scheme, a bucket is an absolute directory
    path. Lines parsed as ``malformed`` are written to the target's :data:`MALFORMED_EVENT_LOG`.
    """
    logs = {}
    if "malformed" in events.columns:
        logs[MALFORMED_EVENT_LOG] = events.filter("malformed IS NOT NULL").select(
            "malformed.*"
        )
        events = events.filter("malformed IS NULL")
    files = events.groupBy(object_uri(scheme).alias("uri")).agg(
        F.count("*").alias("runs")
    )
    return load_files(files, target, schema=schema, load_id=load_id, logs=logs)


def load_json_events(
    spark: SparkSession, uri: str, target: Target, **options
) -> LoadReport:
    """Run :func:`load_notified_files` on the JSON Lines notifications at ``uri``."""
    return load_notified_files(read_json_events(spark, uri), target, **options)


def retry_refused_files(spark: SparkSession, target: Target) -> LoadReport:
    """Retry, once each, the runs that have failed since their file was last loaded.

    Failed runs are taken from the target's log, and files are read in their current state. Runs
    that fail again remain pending for the next retry. Run only one retry per target at a time.
    """
    log = FILE_LOG.read(spark, target)
    last_loads = (
        log.filter(is_loaded())
        .groupBy("uri")
        .agg(F.max("logged_at").alias("last_loaded"))
    )
    failures = log.filter(is_rejected()).join(last_loads, "uri", "left")
    pending = failures.filter("last_loaded IS NULL OR last_loaded < logged_at").groupBy(
        "uri"
    )
    pending = pending.agg(F.sum(F.coalesce("owed_runs", "runs")).alias("runs")).filter(
        "runs > 0"
    )
    return load_files(pending, target, entries_of=entries_owing_nothing)


def refused_files(spark: SparkSession, target: Target) -> DataFrame:
    """Return ``uri``, ``reason`` and ``bad_columns`` for files whose latest run was rejected."""
    runs = (
        FILE_LOG.read(spark, target).filter(is_loaded() | is_rejected()).groupBy("uri")
    )
    latest = runs.agg(F.max(F.struct("logged_at", "status", "detail")).alias("latest"))
    is_schema_error = F.col("status").isin(MISSING_COLUMNS, TYPE_MISMATCH)
    bad_columns = F.when(is_schema_error, F.col("detail")).alias("bad_columns")
    rejected = latest.select("uri", "latest.*").filter(is_rejected())
    return rejected.select("uri", F.col("status").alias("reason"), bad_columns)


def check_file_schemas(
    spark: SparkSession, root: str, schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    """Validate each file ``root/bucket/name`` against ``schema`` and report its row count.

    ``detail`` lists the columns that caused the status. This is a dry run that reads only footers.
    """
    bucket = F.substring_index("path", "/", 1)
    return inspect_files(list_files(spark, root), schema).select(
        bucket.alias("bucket"),
        F.substr("path", F.length(bucket) + 2).alias("name"),
        "status",
        F.when(F.col("status") != UNREADABLE, F.col("detail")).alias("detail"),
        "file_rows",
    )

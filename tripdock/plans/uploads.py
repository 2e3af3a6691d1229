"""Loads of selected uploads from the upload archive, and catch-up loads of missed uploads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripdock.cluster import pin, checkpoint_with_metrics, compute_task_count
from tripdock.functions.names import object_uri
from tripdock.functions.schema import TRIP_SCHEMA, quoted
from tripdock.functions.status import appended_rows, is_loadable, is_loaded, run_status
from tripdock.functions.values import micros_between, total
from tripdock.operators.repeat import (
    IN_PLACE_LIMIT,
    ROWS_PER_TASK,
    repeat_across_tasks,
    repeat_in_place,
)
from tripdock.operators.versions import FILE_KEY, latest_uploads
from tripdock.plans.files import FILE_LOG
from tripdock.plans.report import LoadReport
from tripdock.sinks.target import AuditLog, Target, append_table, create_table_if_needed
from tripdock.sources.archive import UploadArchive

UPLOAD_LOG = AuditLog(
    "uploads",
    "uri string, file_id bigint, status string, detail string, runs bigint, appended_rows bigint",
)

# Size limit for the pushed-down IN list of IDs, which lets the scan skip most of the archive.
FILTER_LIMIT = 2_000
# Maximum number of rows to broadcast, at about 50 bytes each.
BROADCAST_LIMIT = 1_000_000

_UPLOAD_KEY = ["row_table", "file_id"]
_BITMAP_SIZE_WORDS = 1 << 20


def append_uploads(
    runs: DataFrame,
    archive: UploadArchive,
    target: Target,
    schema: StructType,
    *,
    scheme: str = "gs",
    load_id: str | None = None,
) -> LoadReport:
    """Append each loadable upload in ``runs`` the number of times given by its ``runs`` column.

    ``runs`` has the columns of ``archive.uploads(schema)`` and no duplicate uploads. Each row's
    outcome is written to the target's :data:`UPLOAD_LOG`. The archive's ID column is scanned to
    count the rows per upload, and then the trip data is read once.
    """
    runs = pin(runs)
    loadable = runs.filter(is_loadable())
    rows = archive.rows(schema).filter(_upload_id_pushdown_filter(loadable))
    row_counts = rows.groupBy(_UPLOAD_KEY).agg(F.count("*").alias("file_rows"))
    with_row_counts = loadable.join(row_counts, _UPLOAD_KEY, "left").fillna(
        0, "file_rows"
    )
    is_hot = (F.col("runs") > IN_PLACE_LIMIT) & (appended_rows() > ROWS_PER_TASK)
    runs, counts = checkpoint_with_metrics(
        with_row_counts.unionByName(
            runs.filter(~is_loadable()), allowMissingColumns=True
        ),
        uploads=F.count_if(is_loadable()),
        hot_uploads=F.count_if(is_hot),
        rows=total(appended_rows()),
        loaded_runs=total(F.when(is_loadable(), F.col("runs"))),
        failed_runs=total(F.when(~is_loadable(), F.col("runs"))),
    )
    selected = runs.filter(is_loadable()).select(*_UPLOAD_KEY, "runs", "file_rows")
    if counts["uploads"] <= BROADCAST_LIMIT:
        rows = rows.join(F.broadcast(selected), _UPLOAD_KEY)
    else:
        rows = _salted_join(
            _prefilter_by_bitmap(rows, selected), selected, counts["rows"]
        )
    rows = rows.drop(*_UPLOAD_KEY, "file_rows")
    if counts["hot_uploads"]:
        n_tasks = compute_task_count(
            rows.sparkSession, counts["rows"], least=1, most=ROWS_PER_TASK
        )
        rows = repeat_across_tasks(rows, "runs", n_tasks)
    else:
        rows = repeat_in_place(rows, "runs")

    uri = object_uri(scheme).alias("uri")
    run_count = F.col("runs").cast("bigint")
    outcomes = runs.select(
        uri, "file_id", run_status(), "detail", run_count, appended_rows()
    )
    logs = {UPLOAD_LOG: outcomes}
    written = append_table(
        rows, target, load_id=load_id, logs=logs, expected_rows=counts["rows"]
    )
    report = LoadReport(written, counts["loaded_runs"], counts["failed_runs"], outcomes)
    report.warn_of_failures(target.name, UPLOAD_LOG.name)
    return report


def _upload_id_pushdown_filter(uploads: DataFrame) -> Column:
    """Build a pushdown predicate: an IN list for the smallest IDs and a range for the rest."""
    ids = uploads.select("file_id").dropna()
    smallest = [row.file_id for row in ids.orderBy("file_id").take(FILTER_LIMIT + 1)]
    in_list = F.expr(
        f"file_id IN ({', '.join(f'{i}L' for i in smallest)})" if smallest else "false"
    )
    if len(smallest) <= FILTER_LIMIT:
        return in_list
    return in_list | F.col("file_id").between(
        smallest[-1], ids.agg(F.max("file_id")).first()[0]
    )


def _prefilter_by_bitmap(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Drop most rows that do not match ``uploads`` before any shuffle, via a fixed-size bitmap."""
    word_index = F.pmod(F.xxhash64("file_id"), F.lit(_BITMAP_SIZE_WORDS))
    bit_mask = F.expr("shiftleft(1L, hash(file_id))")
    bitmap = uploads.groupBy(word_index.alias("__word")).agg(
        F.bit_or(bit_mask).alias("__bits")
    )
    is_bit_set = (word_index == F.col("__word")) & (
        bit_mask.bitwiseAND(F.col("__bits")) != 0
    )
    return rows.join(F.broadcast(bitmap), is_bit_set, "left_semi")


def _salted_join(rows: DataFrame, uploads: DataFrame, total_rows: int) -> DataFrame:
    """Sort-merge join on a salted key, spreading each large upload over as many tasks as it needs.

    The number of rows per salt is high enough that the skewed uploads can still be broadcast.
    """
    rows_per_salt = max(ROWS_PER_TASK, total_rows // _BITMAP_SIZE_WORDS)
    uploads = uploads.withColumn(
        "__salts", F.floor(F.col("file_rows") / rows_per_salt) + 1
    )
    skewed = F.broadcast(uploads.filter("__salts > 1").select(*_UPLOAD_KEY, "__salts"))
    salt = F.pmod(
        F.xxhash64(*map(quoted, rows.columns)), F.coalesce("__salts", F.lit(1))
    )
    rows = rows.join(skewed, _UPLOAD_KEY, "left").withColumn("__salt", salt)
    uploads = uploads.withColumn(
        "__salt", F.explode(F.sequence(F.lit(0), F.col("__salts") - 1))
    )
    return rows.join(uploads.hint("merge"), [*_UPLOAD_KEY, "__salt"]).drop(
        "__salt", "__salts"
    )


def filter_unloaded_uploads(uploads: DataFrame, target: Target) -> DataFrame:
    """Return the ``uploads`` whose ``file_id`` is not marked as loaded in the target's upload log.

    Names without an upload bypass the join, where their null IDs would skew a single partition.
    """
    uploads = pin(uploads)
    found = uploads.filter("file_id IS NOT NULL")
    loaded = UPLOAD_LOG.read(uploads.sparkSession, target).filter(
        is_loaded() & _upload_id_pushdown_filter(found)
    )
    pending = found.join(loaded.select("file_id"), "file_id", "left_anti")
    return pending.unionByName(uploads.filter("file_id IS NULL"))


def find_missed_uploads(events: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return each file's latest upload if no event for the file was delivered since it finished."""
    last_deliveries = events.groupBy(FILE_KEY).agg(
        F.max("delivered_at").alias("last_told")
    )
    return (
        latest_uploads(uploads)
        .join(last_deliveries, FILE_KEY, "left")
        .filter(
            F.col("last_told").isNull() | (F.col("last_told") < F.col("created_at"))
        )
        .drop("last_told")
    )


def catch_up_missed_files(
    events: DataFrame,
    archive: UploadArchive,
    target: Target,
    *,
    before: datetime | None = None,
    scheme: str = "gs",
    schema: StructType = TRIP_SCHEMA,
) -> LoadReport:
    """Load uploads whose event was lost once each, skipping those the target has logged as loaded.

    The report's outcomes list the missed files, with the reason for those that cannot be loaded.
    Set ``before`` (UTC) to exclude recent uploads, whose events may still be in flight.
    """
    target_schema = create_table_if_needed(events.sparkSession, target, schema)
    missed = filter_unloaded_uploads(
        find_missed_uploads(events, archive.uploads(target_schema)), target
    )
    if before:
        missed = missed.filter(
            F.col("created_at") < F.lit(str(before)).cast("timestamp_ntz")
        )
    runs = _exclude_loaded_from_bucket(missed, target, scheme).withColumn(
        "runs", F.lit(1)
    )
    return append_uploads(runs, archive, target, target_schema, scheme=scheme)


def _exclude_loaded_from_bucket(
    uploads: DataFrame, target: Target, scheme: str
) -> DataFrame:
    """Exclude uploads whose file has since been loaded directly from its bucket."""
    last_loads = (
        FILE_LOG.read(uploads.sparkSession, target)
        .filter(is_loaded())
        .groupBy("uri")
        .agg(F.max(F.unix_micros("logged_at")).alias("last_read"))
    )
    created_micros = micros_between(
        F.lit("1970-01-01").cast("timestamp_ntz"), F.col("created_at")
    )
    loaded_since = (object_uri(scheme) == F.col("uri")) & (
        created_micros <= F.col("last_read")
    )
    return uploads.join(last_loads, loaded_since, "left_anti")

"""Daily loads and resumable backfills of the fleets' dated files."""

from __future__ import annotations

import posixpath
from collections.abc import Collection
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripdock.cluster import checkpoint_with_metrics
from tripdock.errors import NOT_FOUND, SKIPPED
from tripdock.functions.names import DAILY_TRIPS, DailyNaming
from tripdock.functions.schema import TRIP_SCHEMA
from tripdock.functions.status import is_loaded
from tripdock.plans.files import FILE_LOG, entries_owing_nothing, load_files
from tripdock.plans.report import LoadReport
from tripdock.plans.uploads import UPLOAD_LOG
from tripdock.sinks.target import Target, create_table_if_needed
from tripdock.sources.listing import label_files
from tripdock.sources.parquet import dataset_label, union_skipped_files


def daily_load(
    spark: SparkSession,
    root: str,
    target: Target,
    day: date | None = None,
    *,
    naming: DailyNaming = DAILY_TRIPS,
    folders: bool = False,
    schema: StructType = TRIP_SCHEMA,
    load_id: str | None = None,
) -> LoadReport:
    """Load every file under ``root`` whose name matches ``day``, which defaults to today.

    With ``folders``, a matching directory is also an input. It is loaded atomically, each part file
    with its own schema. The log gets one entry for it and one for each skipped marker file.

    A day with no input is reported as one failed run. Rerunning a day duplicates its rows unless
    the same ``load_id`` is used; :func:`backfill_daily_files` skips inputs that are already loaded.
    """
    name = naming.file_name(day or date.today())
    files = _list_dated_files(spark, root, {name}, folders)
    if files.filter(F.col("label") != SKIPPED).isEmpty():
        # Omit load_id so that a retry with the same ID still loads the files once they arrive.
        missing = spark.range(1).select(F.lit(posixpath.join(root, name)).alias("uri"))
        return load_files(
            missing, target, schema=schema, entries_of=entries_owing_nothing
        )
    if folders:
        return _load_inputs_atomically(files, target, schema=schema, load_id=load_id)
    return load_files(files.select("uri"), target, schema=schema, load_id=load_id)


def backfill_daily_files(
    spark: SparkSession,
    root: str,
    target: Target,
    start: date,
    end: date,
    *,
    naming: DailyNaming = DAILY_TRIPS,
    folders: bool = False,
    schema: StructType = TRIP_SCHEMA,
    days_per_load: int = 7,
) -> DataFrame:
    """Load the daily inputs from ``start`` to ``end`` (inclusive) that are not yet in ``target``.

    Dates are loaded in order, in batches of ``days_per_load``, so an interruption loses at most one
    batch. Progress is tracked in the target's logs, which are committed with the rows. A restart
    therefore reloads nothing, and picks up files and ``folders`` that have since arrived or been
    repaired. Run only one backfill per target at a time. Returns :func:`daily_load_summary`.
    """
    if end < start or days_per_load < 1:
        raise ValueError("expected first <= last and at least one day per load")
    create_table_if_needed(spark, target, schema)
    names = {
        naming.file_name(start + timedelta(n)) for n in range((end - start).days + 1)
    }
    loaded = _read_combined_logs(spark, target).filter(is_loaded())
    pending, metrics = checkpoint_with_metrics(
        _list_dated_files(spark, root, names, folders)
        .withColumn("run_date", naming.date_of("whole"))
        .join(
            loaded.select(F.col("uri").alias("whole")).distinct(), "whole", "left_anti"
        ),
        dates=F.collect_set("run_date"),
    )
    batch_end = None
    for day in sorted(metrics["dates"]):
        if batch_end is None or day > batch_end:
            batch_end = day + min(timedelta(days_per_load - 1), end - day)
            files = pending.filter(F.col("run_date").between(day, batch_end))
            if folders:
                _load_inputs_atomically(files, target)
            else:
                load_files(
                    files.select("uri"), target, entries_of=entries_owing_nothing
                )
    return daily_load_summary(spark, target, start, end, naming=naming)


def _list_dated_files(
    spark: SparkSession, root: str, names: Collection[str], folders: bool
) -> DataFrame:
    """List only the files of dated inputs; ``whole`` is the URI of the input a file belongs to."""
    files = label_files(spark, root, partial(_get_dated_label, names, folders))
    label, relative_path = (F.split("label", ":", 2)[i] for i in (0, 1))
    input_uri = F.left("uri", F.length("uri") - F.length(relative_path))
    return files.select("uri", input_uri.alias("whole"), label.alias("label"))


def _get_dated_label(
    names: Collection[str], folders: bool, path: str, size: int | None
) -> str | None:
    """Return ``<dataset label>:<path within the input>`` for a file of a dated input."""
    if size is None:
        return ""
    segments = path.split("/")
    for depth in range(len(segments), 0 if folders else len(segments) - 1, -1):
        if segments[depth - 1] in names:
            relative_path = "/".join(["", *segments[depth:]])
            return f"{dataset_label(relative_path, size)}:{relative_path}"
    return None


def _load_inputs_atomically(files: DataFrame, target: Target, **options) -> LoadReport:
    """Load each input atomically. A rejected directory needs a backfill, not a per-file retry."""

    def build_log_entries(part_files: DataFrame) -> DataFrame:
        inputs = part_files.groupBy(F.col("whole").alias("uri")).agg(
            *(
                F.min_by(name, "uri").alias(name)
                for name in ("status", "detail", "runs")
            ),
            F.sum("file_rows").alias("file_rows"),
        )
        return entries_owing_nothing(union_skipped_files(inputs, files))

    part_files = files.filter(F.col("label") != SKIPPED)
    return load_files(part_files, target, entries_of=build_log_entries, **options)


def daily_load_summary(
    spark: SparkSession,
    target: Target,
    start: date,
    end: date,
    *,
    naming: DailyNaming = DAILY_TRIPS,
) -> DataFrame:
    """Count loaded files, still-failing files and appended rows for each ``run_date``."""
    files = (
        _read_combined_logs(spark, target)
        .withColumn("run_date", naming.date_of("uri"))
        .filter(
            F.col("run_date").between(start, end)
            & ~F.col("status").isin(NOT_FOUND, SKIPPED)
        )
        .groupBy("run_date", "uri")
        .agg(
            F.bool_or(is_loaded()).alias("loaded"),
            F.sum("appended_rows").alias("appended_rows"),
        )
    )
    date_spine = spark.range((end - start).days + 1, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("run_date"),
        F.lit(0).alias("appended_rows"),
    )
    return (
        files.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("run_date")
        .agg(
            F.count_if("loaded").alias("loaded_files"),
            F.count_if(~F.col("loaded")).alias("failed_files"),
            F.sum("appended_rows").alias("appended_rows"),
        )
    )


def _read_combined_logs(spark: SparkSession, target: Target) -> DataFrame:
    file_log = FILE_LOG.read(spark, target)
    upload_log = UPLOAD_LOG.read(spark, target)
    return file_log.unionByName(upload_log, allowMissingColumns=True)

"""Audit event-triggered runs using the storage events and the upload archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripdock.functions.names import object_uri
from tripdock.functions.schema import TRIP_SCHEMA
from tripdock.functions.status import appended_rows, is_loadable, run_status
from tripdock.operators.repeat import repeat_evenly
from tripdock.sources.archive import UploadArchive, resolve_deliveries


def get_run_outcomes(
    events: DataFrame,
    archive: UploadArchive,
    *,
    scheme: str = "gs",
    schema: StructType = TRIP_SCHEMA,
) -> DataFrame:
    """Return the upload read, run status and appended row count for each row of ``events``."""
    outcomes = resolve_deliveries(
        events, archive.counted_uploads(schema), "event_id"
    ).select(
        "event_id",
        "delivered_at",
        object_uri(scheme).alias("uri"),
        F.col("file_id").alias("read_file_id"),
        run_status(),
        F.when(is_loadable(), F.col("file_rows")).otherwise(0).alias("appended_rows"),
        "runs",
    )
    return repeat_evenly(outcomes, "runs")


def reconcile_uploads(
    events: DataFrame, archive: UploadArchive, *, schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    """Return each upload's row count, run count and total number of rows appended.

    ``status`` is ``unfit``, ``never_loaded``, ``loaded_once`` or ``loaded_repeatedly``.
    """
    run_counts = (
        resolve_deliveries(events, archive.uploads(schema))
        .groupBy("file_id")
        .agg(F.sum("runs").alias("runs"))
    )
    status = (
        F.when(~is_loadable(), "unfit")
        .when(F.col("runs") == 0, "never_loaded")
        .when(F.col("runs") == 1, "loaded_once")
        .otherwise("loaded_repeatedly")
    )
    return (
        archive.counted_uploads(schema)
        .join(run_counts, "file_id", "left")
        .withColumn("runs", F.coalesce("runs", F.lit(0)))
        .select("file_id", "file_rows", "runs", status.alias("status"), appended_rows())
    )

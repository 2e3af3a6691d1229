"""Load files as their storage events arrive. Failed runs are logged without stopping the stream.

These streams have no watermark, so late events are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripdock.functions.schema import TRIP_SCHEMA
from tripdock.functions.status import is_loadable
from tripdock.operators.versions import FILE_KEY
from tripdock.plans.files import load_notified_files
from tripdock.plans.uploads import (
    BROADCAST_LIMIT,
    append_uploads,
    filter_unloaded_uploads,
)
from tripdock.sinks.target import Target, create_table_if_needed
from tripdock.sources.archive import UploadArchive, resolve_deliveries
from tripdock.streaming.batches import MicroBatch, start_load_stream


def stream_notified_objects(
    events: DataFrame,
    target: Target,
    checkpoint: str,
    *,
    scheme: str = "gs",
    schema: StructType = TRIP_SCHEMA,
    watch_every: str | None = None,
) -> StreamingQuery:
    """For each event, load the current version of the object at ``scheme://bucket/name``."""
    create_table_if_needed(events.sparkSession, target, schema)

    def load_batch(batch: MicroBatch) -> None:
        load_notified_files(batch.rows, target, scheme=scheme, load_id=batch.load_id)

    events = events.select(
        [name for name in events.columns if name in (*FILE_KEY, "malformed")]
    )
    return start_load_stream(
        events, load_batch, target, checkpoint, watch_every=watch_every
    )


def stream_notified_uploads(
    events: DataFrame,
    open_archive: Callable[[SparkSession], UploadArchive],
    target: Target,
    checkpoint: str,
    *,
    each_upload_once: bool = False,
    scheme: str = "gs",
    schema: StructType = TRIP_SCHEMA,
    watch_every: str | None = None,
) -> StreamingQuery:
    """For each event, load the archived version of its file as of the delivery time.

    The result is independent of stream lag. The archive is reopened for each batch and must
    contain an upload, including its rows, before that upload's events enter the stream.

    A redelivered event reloads its upload unless ``each_upload_once`` is set. In that case, uploads
    are deduplicated against the target's upload log, which persists across checkpoints; run only
    one such stream per target. A new upload that reuses an existing name is loaded either way.
    """
    target_schema = create_table_if_needed(events.sparkSession, target, schema)

    def load_batch(batch: MicroBatch) -> None:
        archive = open_archive(batch.rows.sparkSession)
        uploads = _prefilter_uploads(archive.uploads(target_schema), batch.rows)
        runs = (
            resolve_deliveries(batch.rows, uploads)
            .groupBy(*FILE_KEY, "file_id", "row_table", "status", "detail")
            .agg(F.sum("runs").alias("runs"))
        )
        if each_upload_once:
            deduplicated_run_count = F.when(is_loadable(), 1).otherwise(F.col("runs"))
            runs = filter_unloaded_uploads(runs, target).withColumn(
                "runs", deduplicated_run_count
            )
        append_uploads(
            runs, archive, target, target_schema, scheme=scheme, load_id=batch.load_id
        )

    deliveries = events.select(*FILE_KEY, "delivered_at")
    return start_load_stream(
        deliveries, load_batch, target, checkpoint, watch_every=watch_every
    )


def _prefilter_uploads(uploads: DataFrame, deliveries: DataFrame) -> DataFrame:
    """For a small batch, use a broadcast semi-join to avoid shuffling unreferenced uploads.

    Large batches skip the filter: a shuffle join on the file key would send a hot key to one task.
    """
    if deliveries.count() > BROADCAST_LIMIT:
        return uploads
    key_hashes = F.broadcast(deliveries.select(F.xxhash64(*FILE_KEY).alias("named")))
    return uploads.join(
        key_hashes, F.xxhash64(*FILE_KEY) == F.col("named"), "left_semi"
    )

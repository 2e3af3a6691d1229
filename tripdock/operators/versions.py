"""Resolve file versions: the latest upload, or the current upload as of a given time.

Files are keyed by ``(bucket, name)``. Each upload supersedes earlier uploads of the same file,
ordered by ``created_at`` with ties going to the greatest ``file_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripdock.cluster import pin

FILE_KEY = ["bucket", "name"]
_VERSION_ORDER_COLUMNS = ["created_at", "file_id"]


def _upload_struct(uploads: DataFrame) -> Column:
    """Pack an upload's non-key columns into a struct that sorts in version order."""
    return F.struct(
        *_VERSION_ORDER_COLUMNS,
        *(c for c in uploads.columns if c not in FILE_KEY + _VERSION_ORDER_COLUMNS),
    )


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload of each file."""
    latest = uploads.groupBy(FILE_KEY).agg(
        F.max(_upload_struct(uploads)).alias("upload")
    )
    return latest.select(*FILE_KEY, "upload.*").select(uploads.columns)


def with_upload_as_of_delivery(deliveries: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add an ``upload`` struct to each delivery with its file's version as of ``delivered_at``.

    The struct is null if the file did not exist yet. Identical deliveries land in the same
    partition, so aggregate them into a single row with a count first.

    Joining on the file key would produce a cross product per file, and a window over the file key
    would send a hot key to a single task. Instead, both inputs are unioned into one timeline and
    evenly range-partitioned, so a file may span partitions. Each delivery takes the latest
    preceding upload in its partition, falling back to the latest from earlier partitions.
    """
    upload_events = uploads.select(
        *FILE_KEY,
        F.col("created_at").alias("at"),
        _upload_struct(uploads).alias("upload"),
    )
    delivery_events = deliveries.select(
        *FILE_KEY,
        F.col("delivered_at").alias("at"),
        F.struct(*(c for c in deliveries.columns if c not in FILE_KEY)).alias(
            "delivery"
        ),
    )
    # Nulls sort first, so an upload precedes a delivery with the same timestamp.
    sort_columns = ["at", "delivery"]
    # Range bounds are sampled, so materialize to give both uses below the same partitioning.
    timeline = pin(
        delivery_events.unionByName(upload_events, allowMissingColumns=True)
        .repartitionByRange(*FILE_KEY, *sort_columns, "upload.file_id")
        .withColumn("slice", F.spark_partition_id())
    )

    prior_partitions = (
        Window.partitionBy(FILE_KEY)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_uploads = (
        timeline.groupBy(*FILE_KEY, "slice")
        .agg(F.max("upload").alias("upload"))
        .select(
            *FILE_KEY, "slice", F.max("upload").over(prior_partitions).alias("carried")
        )
        .filter(F.col("carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*FILE_KEY, "slice")
        .orderBy(sort_columns)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("upload", F.max("upload").over(running_window))
        .filter(F.col("delivery").isNotNull())
        # Broadcasts at most one row per partition: only its first file can have begun earlier.
        .join(F.broadcast(prior_uploads), [*FILE_KEY, "slice"], "left")
        .select(
            *FILE_KEY, "delivery.*", F.coalesce("upload", "carried").alias("upload")
        )
    )

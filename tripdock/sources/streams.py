"""Streaming sources for landing files and storage events (object write notifications)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.streaming import DataStreamReader

from tripdock.sources.patterns import escape_wildcards

EVENT_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("bucket", StringType()),
        StructField("name", StringType()),
        StructField("file_id", LongType()),
        StructField("event_time", TimestampNTZType()),
        StructField("delivered_at", TimestampNTZType()),
        StructField("size_bytes", LongType()),
        StructField("content_type", StringType()),
        StructField("metadata", StringType()),
    ]
)

# By default, the file source ignores files more than a week older than the newest it has seen.
_UNLIMITED_FILE_AGE = "365000d"


def watch_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    *,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` recursively, regardless of file age.

    Spark treats names that begin with ``_`` or ``.`` as hidden, so a file can be written under
    such a name and renamed once it is complete.
    """
    return (
        _stream_reader(spark, max_files)
        .schema(schema)
        .parquet(escape_wildcards(folder))
    )


def watch_lines(
    spark: SparkSession, folder: str, *, max_files: int | None = None
) -> DataFrame:
    """Stream lines from text files, discovered as in :func:`watch_folder`."""
    return _stream_reader(spark, max_files).text(escape_wildcards(folder))


def watch_uris(
    spark: SparkSession, folder: str, *, max_files: int | None = None
) -> DataFrame:
    """Stream the ``uri`` of each non-empty file without opening it. See :func:`watch_folder`."""
    schema = (
        "path string, modificationTime timestamp_ltz, length bigint, content binary"
    )
    files = _stream_reader(spark, max_files).load(
        escape_wildcards(folder), "binaryFile", schema
    )
    return files.select(
        F.regexp_replace("path", "^([^:/]+):/(?!/)", "$1:///").alias("uri")
    )


def watch_events(
    spark: SparkSession, folder: str, *, max_files: int | None = None
) -> DataFrame:
    """Stream storage events delivered to ``folder`` as Parquet files."""
    return watch_folder(spark, folder, EVENT_SCHEMA, max_files=max_files)


def _stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge=_UNLIMITED_FILE_AGE,
        ignoreCorruptFiles=False,
        ignoreMissingFiles=False,
    )
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
